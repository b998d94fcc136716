SELECT
    dayname(sale_date) AS day_name,
    (isodow(sale_date) - 1)::INT AS day_of_week,
    coalesce(sum(quantity::BIGINT * price), 0)::BIGINT AS total_sales,
    avg(quantity::BIGINT * price) AS avg_sales
FROM shop_sales
WHERE sale_date IS NOT NULL
GROUP BY ALL
