WITH checked AS (
    SELECT DISTINCT
        *,
        CASE
            WHEN view_id IS NULL OR movie_id IS NULL OR user_id IS NULL OR view_date IS NULL
                THEN 'missing_value'
            WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
            WHEN user_id NOT IN (SELECT user_id FROM viewers) THEN 'unknown_user'
            WHEN year(view_date) NOT IN (2024, 2025) THEN 'unknown_date'
            WHEN view_id IN (SELECT view_id FROM view_logs) THEN 'duplicate_id'
        END AS fault
    FROM view_updates
)
SELECT
    update_id,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN update_id > min(update_id) OVER (PARTITION BY view_id, fault) THEN 'duplicate_id'
        ELSE 'inserted'
    END AS outcome,
    view_id,
    movie_id,
    user_id,
    view_date,
    rating,
    coalesce(view_count, 1) AS view_count,
    coalesce(created_at, TIMESTAMP '2026-01-02') AS created_at
FROM checked
