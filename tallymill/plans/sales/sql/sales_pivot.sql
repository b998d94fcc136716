SELECT
    sale_date,
    (sum(total_sales) FILTER (category = 'audio'))::BIGINT AS audio,
    (sum(total_sales) FILTER (category = 'beauty'))::BIGINT AS beauty,
    (sum(total_sales) FILTER (category = 'kitchen'))::BIGINT AS kitchen,
    (sum(total_sales) FILTER (category = 'outdoor'))::BIGINT AS outdoor,
    (sum(total_sales) FILTER (category = 'pets'))::BIGINT AS pets,
    (sum(total_sales) FILTER (category = 'toys'))::BIGINT AS toys,
    (sum(total_sales) FILTER (category NOT IN ('audio', 'beauty', 'kitchen', 'outdoor', 'pets', 'toys')))
        ::BIGINT AS unlisted
FROM @date_category_sales
GROUP BY sale_date
