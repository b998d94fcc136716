SELECT log_id, user_id, action_name, created_at FROM user_logs
