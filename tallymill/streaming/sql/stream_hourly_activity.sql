SELECT date_trunc('hour', created_at) AS hour_start, action_name, count(*) AS event_count
FROM user_logs
WHERE created_at IS NOT NULL
GROUP BY hour_start, action_name
