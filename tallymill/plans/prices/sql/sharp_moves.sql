SELECT
    symbol,
    trade_date,
    close_price,
    change_rate,
    CASE WHEN change_rate > 0 THEN 'rise' ELSE 'fall' END AS direction
FROM daily_bars
WHERE abs(change_rate) >= 0.05 AND NOT isnan(change_rate)
