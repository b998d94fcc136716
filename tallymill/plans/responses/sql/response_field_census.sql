WITH RECURSIVE found (response_id, json_path, value) AS (
    SELECT response_id, '$', document
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM api_responses)
    WHERE http_status = 200 AND json_type(document) = 'OBJECT'
    UNION ALL
    SELECT response_id, json_path || child.step, child.value
    FROM (
        SELECT
            response_id,
            json_path,
            unnest(CASE json_type(value)
                WHEN 'ARRAY' THEN [{'step': '[]', 'value': element} FOR element IN json_extract(value, '$[*]')]
                WHEN 'OBJECT' THEN [
                    {'step': '.' || member[1], 'value': member[2]}
                    FOR member, n IN list_zip(json_keys(value), json_extract(value, '$.*'))
                    IF NOT list_contains(json_keys(value)[n + 1:], member[1])
                ]
            END) AS child
        FROM found
    )
)
SELECT
    endpoint,
    json_path,
    CASE
        WHEN json_type(value) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(value))
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        ELSE 'number'
    END AS json_type,
    count(*) AS value_count,
    count(DISTINCT response_id) AS response_count,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen
FROM found JOIN api_responses USING (response_id)
GROUP BY ALL
