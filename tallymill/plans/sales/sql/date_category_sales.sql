SELECT sale_date, category, coalesce(sum(quantity::BIGINT * price), 0)::BIGINT AS total_sales
FROM shop_sales
WHERE sale_date IS NOT NULL AND category IS NOT NULL
GROUP BY sale_date, category
