SELECT
    category,
    sale_date,
    total_sales,
    CASE WHEN count(*) OVER last_5 = 5 THEN avg(total_sales) OVER last_5 END AS ma_5,
    CASE WHEN count(*) OVER last_20 = 20 THEN avg(total_sales) OVER last_20 END AS ma_20,
    total_sales::HUGEINT * count(*) OVER series >= 2 * sum(total_sales) OVER series AS is_spike
FROM @date_category_sales
WINDOW
    series AS (PARTITION BY category),
    last_5 AS (PARTITION BY category ORDER BY sale_date ROWS 4 PRECEDING),
    last_20 AS (PARTITION BY category ORDER BY sale_date ROWS 19 PRECEDING)
