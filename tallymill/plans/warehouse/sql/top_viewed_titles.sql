SELECT
    row_number() OVER (ORDER BY count(*) DESC, title)::INT AS place,
    title,
    count(*) AS view_rows,
    avg(rating) AS avg_rating
FROM view_logs
JOIN movies USING (movie_id)
GROUP BY title
QUALIFY place <= 5
