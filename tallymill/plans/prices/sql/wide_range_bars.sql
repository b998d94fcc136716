SELECT
    symbol,
    trade_date,
    high_price,
    low_price,
    (high_price - low_price) / nullif(close_price, 0) * 100 AS price_range_pct
FROM daily_bars
WHERE price_range_pct >= 5
