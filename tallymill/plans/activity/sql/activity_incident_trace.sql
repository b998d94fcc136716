WITH earlier AS (
    SELECT user_id, log_id AS previous_log_id, action_name AS previous_action, created_at AS previous_at
    FROM user_logs
    WHERE created_at < '2025-11-11'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, log_id DESC) = 1
),
later AS (
    SELECT user_id, log_id AS next_log_id, action_name AS next_action, created_at AS next_at
    FROM user_logs
    WHERE created_at >= '2025-11-12'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, log_id) = 1
),
counted AS (
    SELECT user_id, count(*) FILTER (created_at::DATE = '2025-11-11') AS period_events, count(*) AS total_events
    FROM user_logs
    GROUP BY user_id
)
SELECT *
FROM counted LEFT JOIN earlier USING (user_id) LEFT JOIN later USING (user_id)
WHERE period_events > 0
