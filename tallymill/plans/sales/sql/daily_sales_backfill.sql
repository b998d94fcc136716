-- The category report of every day. The mean price is rounded in whole cents, without floats.
SELECT
    sale_date AS report_date,
    category,
    coalesce(sum(quantity::BIGINT * price), 0)::BIGINT AS total_sales,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    (
        (sign(sum(price)) * ((abs(sum(price)) * 200 + count(price)) // (2 * count(price))))::BIGINT
        * 0.01
    )::DECIMAL(12, 2) AS avg_price,
    count(product) AS product_count
FROM shop_sales
WHERE sale_date IS NOT NULL AND category IS NOT NULL
GROUP BY sale_date, category
