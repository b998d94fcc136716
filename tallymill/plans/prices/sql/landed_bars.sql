-- Every record of the bar files, typed, with whether its key and prices and its rate are sound.
WITH texts AS (
    SELECT
        *,
        fields[list_position(header, 'Date')] AS day,
        [fields[list_position(header, name)] FOR name IN ['Open', 'High', 'Low', 'Close', 'Volume']]
            AS amounts,
        fields[list_position(header, 'Change')] AS rate
    FROM @landed_records
    WHERE starts_with(object_key, 'bars/')
        AND list_has_all(header, ['Symbol', 'Date', 'Open', 'High', 'Low', 'Close', 'Volume'])
)
SELECT
    fields[list_position(header, 'Symbol')] AS symbol,
    try_cast(day AS DATE) AS trade_date,
    try_cast(amounts[1] AS BIGINT) AS open_price,
    try_cast(amounts[2] AS BIGINT) AS high_price,
    try_cast(amounts[3] AS BIGINT) AS low_price,
    try_cast(amounts[4] AS BIGINT) AS close_price,
    try_cast(amounts[5] AS BIGINT) AS volume,
    try_cast(rate AS DOUBLE) AS change_rate,
    landed_at,
    arrival_id,
    record_no,
    coalesce(
        symbol IS NOT NULL AND length(day) = 10 AND trade_date::VARCHAR = day
        AND len([a FOR a IN amounts IF a !~ '^-?[0-9]+$' OR (a <> '' AND try_cast(a AS BIGINT) IS NULL)]) = 0,
        false
    ) AS has_prices,
    list_contains(header, 'Change') AND coalesce(rate ~ '^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]{1,2})?$', true)
        AS has_rate
FROM texts
