SELECT
    year,
    quarter,
    count(DISTINCT date_id) FILTER (is_weekend) AS weekend_days,
    count(DISTINCT date_id) FILTER (NOT is_weekend) AS weekday_days,
    count(view_id) FILTER (is_weekend) AS weekend_views,
    count(view_id) FILTER (NOT is_weekend) AS weekday_views
FROM @calendar_days
LEFT JOIN view_logs ON view_date = date_id
GROUP BY year, quarter
