-- One row per record of each distinct arrival, with empty fields as null.
SELECT * EXCLUDE (record), [nullif(field, '') FOR field IN record] AS fields
FROM (
    SELECT
        * EXCLUDE (records),
        generate_subscripts(records, 1) AS record_no,
        unnest(records) AS record
    FROM @landed_tables
)
