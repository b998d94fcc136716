SELECT
    symbol,
    count(DISTINCT trade_date) AS bar_count,
    min(trade_date) AS first_date,
    max(trade_date) AS last_date,
    count(*) FILTER (kind = 'violation') AS violations,
    count(*) FILTER (kind = 'rise') AS sharp_rises,
    count(*) FILTER (kind = 'fall') AS sharp_falls,
    count(*) FILTER (kind = 'volume') AS volume_spikes,
    count(*) FILTER (kind = 'range') AS wide_ranges,
    (1 - violations / bar_count) * 100 AS quality_score,
    CASE
        WHEN violations = 0 THEN 'perfect'
        WHEN violations * 20 <= bar_count THEN 'very good'
        WHEN violations * 10 <= bar_count THEN 'fair'
        ELSE 'review'
    END AS grade
FROM daily_bars
LEFT JOIN @bar_findings USING (symbol, trade_date)
GROUP BY symbol
