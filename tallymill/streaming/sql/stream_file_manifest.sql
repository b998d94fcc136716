SELECT
    *,
    'processed/' || strftime(processed_time, '%Y/%m/%d/') || string_split(original_file, '/')[-1]
        || '.json' AS manifest_key
FROM @csv_file_profile
