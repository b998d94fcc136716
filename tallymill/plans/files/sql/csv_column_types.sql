WITH columns AS (
    SELECT arrival_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
    FROM @landed_tables
),
cells AS (
    SELECT arrival_id, column_no, column_name, record_no, fields[column_no] AS cell
    FROM columns
    LEFT JOIN @landed_records USING (arrival_id)
)
SELECT
    arrival_id,
    column_no,
    column_name,
    CASE
        WHEN count(cell) = 0 THEN 'empty'
        WHEN bool_and(cell ~ '^-?[0-9]+$') THEN 'integer'
        WHEN bool_and(cell ~ '^-?[0-9]+(\.[0-9]+)?$') THEN 'number'
        WHEN count(*) FILTER (length(cell) = 10 AND try_cast(cell AS DATE)::VARCHAR = cell) = count(cell)
            THEN 'date'
        ELSE 'text'
    END AS inferred_type,
    count(cell) AS value_count,
    count(record_no) - count(cell) AS null_count
FROM cells
GROUP BY arrival_id, column_no, column_name
