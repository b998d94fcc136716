SELECT
    arrival_id,
    object_key AS original_file,
    landed_at AS processed_time,
    len(records) AS row_count,
    len(header)::INT AS column_count,
    CASE
        WHEN list_has_all(header, ['Symbol', 'Date', 'Open', 'High', 'Low', 'Close', 'Volume'])
            AND arrival_id NOT IN (SELECT arrival_id FROM @landed_bars WHERE NOT has_prices)
            THEN 'success'
        ELSE 'failed'
    END AS status
FROM @landed_tables
WHERE starts_with(object_key, 'bars/')
