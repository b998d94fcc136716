SELECT
    category,
    coalesce(sum(quantity::BIGINT * price), 0)::BIGINT AS total_sales,
    avg(quantity::BIGINT * price) AS avg_sales
FROM shop_sales
WHERE category IS NOT NULL
GROUP BY category
