SELECT
    (created_at::DATE - sale_date)::INT AS days_late,
    count(*) AS line_count,
    coalesce(sum(quantity::BIGINT * price), 0)::BIGINT AS total_sales,
    bool_and(created_at >= sale_date + 10) AS misses_report
FROM shop_sales
WHERE sale_date IS NOT NULL
GROUP BY days_late
