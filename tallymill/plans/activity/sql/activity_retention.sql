WITH events AS (
    SELECT
        user_id,
        action_name,
        date_trunc('week', created_at)::DATE AS week,
        date_trunc('week', min(created_at) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM user_logs
    WHERE created_at IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM events GROUP BY ALL)
SELECT
    cohort_week,
    ((week - cohort_week) // 7)::INT AS week_no,
    cohort_users,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (action_name = 'purchase') AS buying_users,
    active_users / cohort_users * 100 AS retention_pct
FROM events JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
