-- The distinct pairs in each movie's latest usable detail document.
SELECT DISTINCT movie_id, id AS genre_id
FROM @response_entries
WHERE response_id IN (
    SELECT last(response_id ORDER BY fetched_at, response_id)
    FROM @usable_responses
    WHERE endpoint = 'movie_detail'
    GROUP BY movie_id
)
