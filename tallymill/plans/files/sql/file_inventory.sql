SELECT
    object_key,
    string_split(object_key, '/')[-1] AS file_name,
    strlen(csv_text) AS size_bytes,
    (round_even(size_bytes * 100 / 1024, 0)::BIGINT * 0.01)::DECIMAL(15, 2) AS size_kb,
    landed_at AS modified_at,
    starts_with(object_key, 'bars/') AS under_prefix
FROM @current_files
