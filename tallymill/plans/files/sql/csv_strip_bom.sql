SELECT
    object_key,
    clean <> csv_text AS had_bom,
    strlen(clean) AS clean_bytes,
    regexp_extract(clean, '^[^\r\n]*') AS first_line
FROM (SELECT *, regexp_replace(csv_text, '^\x{FEFF}', '') AS clean FROM @current_files)
