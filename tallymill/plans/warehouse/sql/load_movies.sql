SELECT * EXCLUDE (fetched_at, response_id, entry_no, page_no, reject_reason)
FROM @movie_page_records
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at, response_id, entry_no) = 1
