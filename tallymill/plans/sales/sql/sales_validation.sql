WITH counts AS (
    SELECT
        count(*) AS "rows",
        count(*) - count(sale_date) AS null_sale_date,
        count(*) - count(category) AS null_category,
        count(*) - count(product) AS null_product,
        count(*) - count(quantity) AS null_quantity,
        count(*) - count(price) AS null_price,
        null_sale_date + null_category + null_product + null_quantity + null_price AS null_total,
        count(*) FILTER (quantity < 0) AS negative_quantity,
        count(*) FILTER (price < 0) AS negative_price,
        count(*) - count(DISTINCT (sale_date, category, product, quantity, price)) AS repeated_lines
    FROM shop_sales
)
SELECT check_name, found FROM counts UNPIVOT (found FOR check_name IN (COLUMNS(*)))
