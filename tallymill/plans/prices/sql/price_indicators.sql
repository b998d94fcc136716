SELECT
    *,
    CASE WHEN count(close_price) OVER last_5 = 5 THEN avg(close_price) OVER last_5 END AS ma_5,
    CASE WHEN count(close_price) OVER last_20 = 20 THEN avg(close_price) OVER last_20 END AS ma_20,
    CASE WHEN count(change_rate) OVER last_20 = 20 THEN stddev_samp(change_rate) OVER last_20 END
        AS volatility_20,
    CASE WHEN count(volume) OVER last_5 = 5 THEN avg(volume) OVER last_5 END AS volume_ma_5,
    high_price - low_price AS price_range,
    price_range / nullif(close_price, 0) * 100 AS price_range_pct,
    (close_price - low_price) / nullif(price_range, 0) * 100 AS close_position
FROM (SELECT * REPLACE (if(isnan(change_rate), NULL, change_rate) AS change_rate) FROM daily_bars)
WINDOW
    last_5 AS (PARTITION BY symbol ORDER BY trade_date ROWS 4 PRECEDING),
    last_20 AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
