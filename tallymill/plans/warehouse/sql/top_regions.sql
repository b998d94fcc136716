SELECT
    row_number() OVER (ORDER BY count(*) DESC, region NULLS LAST)::INT AS place,
    region,
    count(*) AS user_count
FROM viewers
GROUP BY region
QUALIFY place <= 5
