WITH totals AS @date_category_sales,
header AS (
    SELECT category, row_number() OVER (ORDER BY category)::INT AS column_no
    FROM (SELECT DISTINCT category FROM totals)
)
SELECT sale_date, category, column_no, coalesce(total_sales, 0) AS total_sales
FROM (SELECT DISTINCT sale_date FROM totals)
CROSS JOIN header
LEFT JOIN totals USING (sale_date, category)
