SELECT symbol, trade_date, volume, avg(volume) OVER series AS mean_volume
FROM daily_bars
WINDOW series AS (PARTITION BY symbol)
QUALIFY volume::HUGEINT * count(volume) OVER series >= 2 * sum(volume) OVER series
