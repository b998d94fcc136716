WITH lines AS (
    SELECT
        *,
        quantity::BIGINT * price AS total,
        row_number() OVER (PARTITION BY sale_date, category, product, quantity, price) > 1 AS is_repeat
    FROM shop_sales
    WHERE sale_date IS NOT NULL AND category IS NOT NULL
)
SELECT
    sale_date,
    category,
    count(*) FILTER (is_repeat) AS repeated_lines,
    coalesce(sum(total) FILTER (is_repeat), 0)::BIGINT AS repeated_sales,
    coalesce(sum(total), 0)::BIGINT AS total_sales
FROM lines
GROUP BY sale_date, category
HAVING bool_or(is_repeat)
