SELECT
    symbol,
    trade_date,
    close_price,
    avg(close_price) OVER last_5 AS ma_5,
    avg(close_price) OVER last_20 AS ma_20,
    avg(volume) OVER last_5 AS volume_ma_5,
    high_price - low_price AS price_range,
    price_range / nullif(open_price, 0) * 100 AS price_range_pct_open
FROM daily_bars
WINDOW
    last_5 AS (PARTITION BY symbol ORDER BY trade_date ROWS 4 PRECEDING),
    last_20 AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
