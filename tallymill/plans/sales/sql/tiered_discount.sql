SELECT
    sale_id,
    quantity::BIGINT * price AS total_sales,
    (price::BIGINT * CASE WHEN quantity >= 10 THEN 0.90 WHEN quantity >= 5 THEN 0.95 ELSE 1.00 END)
        ::DECIMAL(12, 2) AS final_price,
    (price - final_price)::DECIMAL(12, 2) AS discount_amount
FROM shop_sales
