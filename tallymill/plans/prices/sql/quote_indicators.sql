SELECT
    symbol,
    received_at,
    update_id,
    close_price,
    CASE WHEN count(close_price) OVER week = 5 THEN avg(close_price) OVER week END AS ma_5,
    CASE WHEN count(close_price) OVER month = 20 THEN avg(close_price) OVER month END AS ma_20,
    CASE WHEN count(rate) OVER month = 20 THEN stddev_samp(rate) OVER month END AS volatility_20,
    CASE WHEN count(volume) OVER week = 5 THEN avg(volume) OVER week END AS volume_ma_5
FROM (SELECT DISTINCT *, CASE WHEN NOT isnan(change_rate) THEN change_rate END AS rate FROM bar_updates)
WHERE symbol IS NOT NULL
WINDOW
    week AS (PARTITION BY symbol ORDER BY received_at, update_id ROWS 4 PRECEDING),
    month AS (PARTITION BY symbol ORDER BY received_at, update_id ROWS 19 PRECEDING)
