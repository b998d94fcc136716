SELECT
    symbol,
    trade_date,
    close_price,
    (close_price / nullif(lag(close_price) OVER series, 0) - 1) * 100 AS change_pct
FROM daily_bars
WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)
