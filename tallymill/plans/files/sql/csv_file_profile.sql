SELECT
    arrival_id,
    object_key AS original_file,
    landed_at AS processed_time,
    greatest(len(lines) - 1, 0) AS row_count,
    coalesce(len(lines[1]), 0)::INT AS column_count,
    'success' AS status
FROM @landed_lines
