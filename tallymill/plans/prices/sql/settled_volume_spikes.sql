-- Pass after pass, as defined: a series goes on for as long as its last pass flagged a bar.
WITH RECURSIVE passes AS (
    SELECT symbol, trade_date, volume, 0 AS round_no, false AS is_flagged, true AS goes_on
    FROM daily_bars
    WHERE volume > 0
    UNION ALL
    SELECT *, bool_or(is_spike) OVER (PARTITION BY symbol)
    FROM (
        SELECT
            symbol,
            trade_date,
            volume,
            round_no + 1,
            volume::HUGEINT * count(*) OVER series >= 2 * sum(volume) OVER series AS is_spike
        FROM passes
        WHERE goes_on AND NOT is_flagged
        WINDOW series AS (PARTITION BY symbol)
    )
),
settled AS (SELECT symbol, avg(volume) AS settled_mean FROM passes WHERE NOT goes_on GROUP BY symbol)
SELECT symbol, trade_date, volume, round_no, settled_mean
FROM passes
JOIN settled USING (symbol)
WHERE is_flagged
