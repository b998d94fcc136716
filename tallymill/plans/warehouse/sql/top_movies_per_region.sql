SELECT
    region,
    row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, movie_id)::INT AS place,
    movie_id,
    title,
    count(*) AS view_rows,
    avg(rating) AS avg_rating
FROM view_logs
JOIN movies USING (movie_id)
JOIN viewers USING (user_id)
WHERE region IS NOT NULL
GROUP BY region, movie_id, title
QUALIFY place <= 5
