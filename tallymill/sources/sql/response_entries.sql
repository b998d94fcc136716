-- One row per list element of the usable responses, with its id if that is a JSON integer.
SELECT *, CASE WHEN json_type(entry, 'id') LIKE '%BIGINT' THEN try_cast(entry ->> 'id' AS BIGINT) END AS id
FROM (
    SELECT * EXCLUDE (entries), generate_subscripts(entries, 1)::INT AS entry_no, unnest(entries) AS entry
    FROM @usable_responses
)
