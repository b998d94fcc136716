SELECT * FROM @daily_sales_backfill WHERE report_date = DATE '2025-11-11'
