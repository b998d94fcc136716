SELECT
    symbol,
    date_trunc('month', trade_date)::DATE AS month_start,
    count(*) AS bar_count,
    any_value(open_price ORDER BY trade_date) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    any_value(close_price ORDER BY trade_date DESC) AS close_price,
    sum(volume)::BIGINT AS volume
FROM daily_bars
GROUP BY symbol, month_start
