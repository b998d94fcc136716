SELECT
    symbol,
    trade_date,
    bars.close_price,
    ma_5,
    ma_20,
    CASE
        WHEN isnan(change_rate) THEN 'none'
        WHEN change_rate >= 0.05 THEN 'rise'
        WHEN change_rate <= -0.05 THEN 'fall'
        ELSE 'none'
    END AS alert
FROM @price_bar_upsert AS bars
JOIN @indicator_refresh USING (symbol, trade_date)
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
