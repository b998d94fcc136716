SELECT view_count, count(*) AS record_count, count(*) / sum(count(*)) OVER () * 100 AS share_pct
FROM view_logs
GROUP BY view_count
