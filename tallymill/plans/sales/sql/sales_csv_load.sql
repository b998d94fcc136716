WITH texts AS (
    SELECT
        arrival_id,
        object_key,
        record_no,
        fields[list_position(header, 'date')] AS day,
        fields[list_position(header, 'category')] AS category,
        fields[list_position(header, 'product')] AS product,
        fields[list_position(header, 'quantity')] AS quantity,
        fields[list_position(header, 'price')] AS price
    FROM @landed_records
    WHERE starts_with(object_key, 'sales/')
        AND arrival_id IN (SELECT arrival_id FROM @current_files)
        AND list_has_all(header, ['date', 'category', 'product', 'quantity', 'price'])
)
SELECT
    row_number() OVER (ORDER BY arrival_id, record_no) AS sale_id,
    object_key,
    try_cast(day AS DATE) AS sale_date,
    category,
    product,
    try_cast(quantity AS INT) AS quantity,
    try_cast(price AS INT) AS price
FROM texts
WHERE (day IS NULL OR (length(day) = 10 AND try_cast(day AS DATE)::VARCHAR = day))
    AND (quantity IS NULL OR (quantity ~ '^-?[0-9]+$' AND try_cast(quantity AS INT) IS NOT NULL))
    AND (price IS NULL OR (price ~ '^-?[0-9]+$' AND try_cast(price AS INT) IS NOT NULL))
