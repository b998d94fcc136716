SELECT
    trade_date,
    count(DISTINCT symbol) AS bar_count,
    count(DISTINCT symbol) FILTER (kind = 'violation') AS invalid_bars,
    count(*) FILTER (kind = 'rise') AS sharp_rises,
    count(*) FILTER (kind = 'fall') AS sharp_falls,
    count(*) FILTER (kind = 'volume') AS volume_spikes,
    count(*) FILTER (kind = 'range') AS wide_ranges
FROM daily_bars
LEFT JOIN @bar_findings USING (symbol, trade_date)
GROUP BY trade_date
