SELECT id AS genre_id, entry ->> 'name' AS genre_name
FROM @response_entries
WHERE endpoint = 'genre_list' AND id IS NOT NULL AND length(genre_name) <= 50
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, response_id, entry_no) = 1
