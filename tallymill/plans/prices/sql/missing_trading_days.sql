SELECT
    symbol,
    lag(trade_date) OVER series AS last_before,
    trade_date AS first_after,
    (day_no - lag(day_no) OVER series - 1)::INT AS missing_days
FROM (SELECT *, dense_rank() OVER (ORDER BY trade_date) AS day_no FROM daily_bars)
WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY missing_days > 0
