SELECT DISTINCT sale_date FROM shop_sales WHERE sale_date IS NOT NULL ORDER BY sale_date
