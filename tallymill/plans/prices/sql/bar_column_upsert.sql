SELECT merged.* EXCLUDE (change_rate), daily_bars.change_rate
FROM @price_bar_upsert AS merged
LEFT JOIN daily_bars USING (symbol, trade_date)
