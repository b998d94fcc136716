WITH records AS (
    SELECT
        arrival_id,
        landed_at,
        split_part(object_key, '/', 1) AS feed,
        [translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR name IN header] AS names,
        fields
    FROM @landed_records
),
firsts AS (
    SELECT feed, column_name, first(arrival_id ORDER BY landed_at, arrival_id) AS first_arrival_id
    FROM (SELECT *, unnest(names) AS column_name FROM records)
    WHERE column_name <> ''
    GROUP BY ALL
),
cells AS (
    SELECT
        firsts.*,
        CASE
            WHEN list_contains(names, column_name) THEN fields[list_position(names, column_name)]
            WHEN column_name = 'note' THEN ''
        END AS value
    FROM firsts JOIN records USING (feed)
)
SELECT
    feed,
    column_name,
    first_arrival_id,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_values
FROM cells
GROUP BY ALL
