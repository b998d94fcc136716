SELECT
    row_number() OVER (ORDER BY created_at DESC NULLS LAST, log_id) AS place,
    log_id,
    user_id,
    action_name,
    created_at
FROM user_logs
