SELECT user_id, count(*) AS event_count
FROM user_logs
WHERE user_id BETWEEN 1000 AND 2000
GROUP BY user_id
