WITH cells AS (
    SELECT 'quantity' AS column_name, quantity::DOUBLE AS value FROM shop_sales
    UNION ALL
    SELECT 'price', price FROM shop_sales
    UNION ALL
    SELECT unnest(['quantity', 'price']), NULL
)
SELECT
    column_name,
    count(value) AS value_count,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_value,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS q2,
    quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM cells
GROUP BY column_name
