-- The limit is compared in whole numbers: 20 times a price minus the frame's sum is 20 times its distance.
WITH framed AS (
    SELECT
        sale_id,
        product,
        sale_date,
        price,
        list(price::HUGEINT) OVER (
            PARTITION BY product ORDER BY sale_date, sale_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
        ) AS earlier
    FROM shop_sales
    WHERE product IS NOT NULL AND sale_date IS NOT NULL AND price IS NOT NULL
),
full_frames AS (
    SELECT * EXCLUDE (earlier), CASE WHEN len(earlier) = 20 THEN earlier END AS prices, list_sum(earlier) AS total
    FROM framed
)
SELECT
    * EXCLUDE (prices, total),
    list_avg(prices) AS mean_price,
    list_stddev_samp(prices) AS price_deviation,
    coalesce(
        19 * (20 * price::HUGEINT - total) * (20 * price::HUGEINT - total)
            > 9 * list_sum([(20 * p - total) * (20 * p - total) FOR p IN prices]),
        false
    ) AS is_outlier
FROM full_frames
