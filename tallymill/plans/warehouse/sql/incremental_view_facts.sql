-- The newest row of a run either loads or is no newer than the mark. So a run's mark is the latest
-- time among the stored rows and the identified rows of all earlier runs.
WITH identified AS (SELECT * FROM view_updates WHERE view_id IS NOT NULL),
marks AS (
    SELECT
        run_no,
        greatest(
            (SELECT max(created_at) FROM view_logs),
            max(max(created_at)) OVER (ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        ) AS mark
    FROM identified
    GROUP BY run_no
)
SELECT view_id, movie_id, user_id, view_date, rating, view_count, created_at
FROM (
    SELECT * FROM view_logs
    UNION ALL BY NAME
    SELECT * FROM identified JOIN marks USING (run_no) WHERE mark IS NULL OR created_at > mark
)
QUALIFY row_number() OVER (
    PARTITION BY view_id ORDER BY run_no DESC NULLS LAST, created_at DESC NULLS LAST, update_id DESC
) = 1
