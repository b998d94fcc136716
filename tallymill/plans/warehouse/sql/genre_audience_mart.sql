SELECT
    date_trunc('month', view_date)::DATE AS month_start,
    genre_id,
    age_group,
    genre_name,
    count(*) AS view_rows,
    sum(coalesce(view_count, 1))::BIGINT AS total_views,
    count(DISTINCT user_id) AS viewer_count,
    avg(rating) AS avg_rating
FROM view_logs
JOIN @movie_genre_names USING (movie_id)
JOIN viewers USING (user_id)
WHERE year(view_date) IN (2024, 2025)
GROUP BY ALL
