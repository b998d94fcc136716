SELECT view_id, movie_id, user_id, view_date, rating, view_count, created_at
FROM (SELECT * FROM view_logs UNION ALL BY NAME SELECT * FROM view_updates)
WHERE view_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY view_id ORDER BY created_at DESC NULLS LAST, update_id DESC NULLS LAST
) = 1
