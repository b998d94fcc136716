SELECT
    count(*) AS row_count,
    avg(rating) AS avg_rating,
    min(rating) AS min_rating,
    max(rating) AS max_rating
FROM view_logs
