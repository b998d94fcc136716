SELECT
    date_trunc('month', sale_date)::DATE AS month_start,
    category,
    count(*) AS line_count,
    count(*) FILTER (quantity >= 5) AS discounted_lines,
    sum(quantity::BIGINT * price)::BIGINT AS gross_sales,
    sum(
        quantity::BIGINT * price
        * CASE WHEN quantity >= 10 THEN 0.10 WHEN quantity >= 5 THEN 0.05 ELSE 0.00 END
    )::DECIMAL(21, 2) AS discount_total,
    (gross_sales - discount_total)::DECIMAL(21, 2) AS net_sales
FROM shop_sales
WHERE sale_date IS NOT NULL AND category IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
GROUP BY month_start, category
