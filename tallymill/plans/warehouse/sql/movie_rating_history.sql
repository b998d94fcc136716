WITH observed AS (
    SELECT id, fetched_at, try_cast((entry -> 'vote_average')::VARCHAR AS DECIMAL(3, 1)) AS vote_average
    FROM @response_entries
    WHERE endpoint = 'movie_page'
        AND id IS NOT NULL
        AND try_cast((entry -> 'vote_average')::VARCHAR AS DOUBLE) BETWEEN 0 AND 10
    QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY response_id DESC, entry_no DESC) = 1
),
changes AS (
    SELECT * FROM observed
    QUALIFY vote_average IS DISTINCT FROM lag(vote_average) OVER (PARTITION BY id ORDER BY fetched_at)
)
SELECT
    id AS movie_id,
    (row_number() OVER in_order)::INT AS version_no,
    vote_average,
    fetched_at AS valid_from,
    lead(fetched_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY id ORDER BY fetched_at)
