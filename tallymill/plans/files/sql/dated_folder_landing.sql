SELECT
    'raw/' || strftime(landed_at, '%Y/%m/%d') || '_' || substr('월화수목금토일', isodow(landed_at), 1)
        || '/' || object_key AS landing_key,
    arrival_id,
    strlen(csv_text) AS size_bytes
FROM landed_files
QUALIFY row_number() OVER (PARTITION BY landing_key ORDER BY landed_at DESC, arrival_id DESC) = 1
