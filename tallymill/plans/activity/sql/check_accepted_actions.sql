SELECT action_name, count(*) AS row_count
FROM user_logs
WHERE action_name NOT IN ('login', 'logout', 'view', 'click', 'purchase', 'search', 'download', 'upload')
GROUP BY action_name
