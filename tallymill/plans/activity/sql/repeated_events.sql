SELECT user_id, action_name, created_at, min(log_id) AS first_log_id, count(*) - 1 AS repeats
FROM user_logs
GROUP BY user_id, action_name, created_at
HAVING count(*) > 1
