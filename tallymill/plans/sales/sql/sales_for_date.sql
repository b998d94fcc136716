SELECT sale_date, category, product, quantity, price
FROM shop_sales
WHERE sale_date = DATE '2025-11-11'
