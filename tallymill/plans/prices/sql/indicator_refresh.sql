-- A full computation, with the merged bars standing in for the stored ones.
WITH merged AS @price_bar_upsert
SELECT symbol, trade_date, close_price, ma_5, ma_20, volatility_20, volume_ma_5
FROM (WITH daily_bars AS (SELECT * FROM merged) SELECT * FROM @price_indicators)
