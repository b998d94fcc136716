SELECT days.*, count(view_id) AS view_rows
FROM @calendar_days AS days
LEFT JOIN view_logs ON view_date = date_id
GROUP BY ALL
