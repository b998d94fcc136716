SELECT symbol, trade_date, change_rate, change_pct / 100 AS close_change
FROM daily_bars
JOIN @price_change_export USING (symbol, trade_date)
WHERE NOT isnan(change_rate) AND abs(change_rate - close_change) > 0.0001
