SELECT * FROM @daily_sales_backfill
