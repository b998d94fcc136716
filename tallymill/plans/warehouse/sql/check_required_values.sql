WITH counts AS (
    SELECT count(*) AS row_count, count(COLUMNS(['view_id', 'movie_id', 'user_id', 'view_date']))
    FROM view_updates
)
SELECT column_name, 'not_null' AS test_name, row_count - filled AS failures, failures = 0 AS passed
FROM counts UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
