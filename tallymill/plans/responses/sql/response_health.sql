SELECT
    saved.endpoint,
    CASE
        WHEN saved.http_status IS DISTINCT FROM 200 THEN 'failed'
        WHEN usable.response_id IS NULL THEN 'malformed'
        WHEN len(entries) = 0 THEN 'empty'
        ELSE 'usable'
    END AS state,
    count(*) AS response_count,
    coalesce(sum(len(entries)), 0)::BIGINT AS entry_count,
    max(saved.fetched_at) AS last_fetched_at
FROM api_responses AS saved
LEFT JOIN @usable_responses AS usable ON saved.response_id = usable.response_id
GROUP BY ALL
