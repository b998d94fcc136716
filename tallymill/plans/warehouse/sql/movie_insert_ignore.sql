SELECT
    response_id,
    entry_no,
    movie_id,
    CASE
        WHEN reject_reason IS NOT NULL THEN 'rejected'
        WHEN movie_id IN (SELECT movie_id FROM movies) OR row_number() OVER arrivals > 1 THEN 'skipped'
        ELSE 'inserted'
    END AS outcome
FROM @movie_page_records
WINDOW arrivals AS (PARTITION BY movie_id, reject_reason ORDER BY fetched_at, response_id, entry_no)
