WITH marked AS (
    SELECT *, coalesce(created_at > lag(created_at) OVER in_order + INTERVAL 30 MINUTE, true) AS starts
    FROM user_logs
    WHERE created_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY created_at, log_id)
),
numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY user_id ORDER BY created_at, log_id)::BIGINT AS session_no
    FROM marked
)
SELECT
    user_id,
    session_no,
    min(created_at) AS started_at,
    max(created_at) AS ended_at,
    first(action_name ORDER BY created_at, log_id) AS first_action,
    last(action_name ORDER BY created_at, log_id) AS last_action,
    count(*) AS event_count,
    count(*) FILTER (action_name = 'purchase') AS purchase_count
FROM numbered
GROUP BY user_id, session_no
