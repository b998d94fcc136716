SELECT sale_date, row_number() OVER (ORDER BY sale_date)::INT AS day_no, count(*) AS line_count
FROM shop_sales
WHERE sale_date IS NOT NULL
GROUP BY sale_date
