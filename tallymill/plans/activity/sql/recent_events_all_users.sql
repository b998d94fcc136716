SELECT
    row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, log_id)::INT AS place,
    log_id,
    user_id,
    action_name,
    created_at,
    count(*) OVER (PARTITION BY user_id) AS event_count
FROM user_logs
QUALIFY place <= 10
