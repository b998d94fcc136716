-- The successful responses whose body is a JSON object, with the elements of their endpoint's list.
WITH documents AS (
    SELECT
        *,
        CASE WHEN json_valid(body) THEN body::JSON END AS document,
        document -> CASE endpoint
            WHEN 'movie_page' THEN 'results'
            WHEN 'leagues' THEN 'countries'
            WHEN 'fixtures' THEN 'events'
            WHEN 'standings' THEN 'table'
            ELSE 'genres'
        END AS list
    FROM api_responses
    WHERE http_status = 200
)
SELECT
    * EXCLUDE (body, document, list),
    CASE WHEN json_type(list) = 'ARRAY' THEN json_extract(list, '$[*]') ELSE [] END AS entries
FROM documents
WHERE json_type(document) = 'OBJECT'
