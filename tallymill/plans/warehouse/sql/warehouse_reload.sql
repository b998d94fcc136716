WITH loaded_movies AS @load_movies, loaded_genres AS @load_genres
SELECT 'dim_movie' AS model, count(*) AS row_count FROM loaded_movies
UNION ALL
SELECT 'movie_with_genre', count(*) FROM loaded_movies
UNION ALL
SELECT 'dim_genre', count(*) FROM loaded_genres
UNION ALL
SELECT 'dim_date', count(*) FROM @calendar_days
UNION ALL
SELECT 'dim_user', count(*) FROM viewers
UNION ALL
SELECT 'movie_genre', count(*)
FROM @listed_movie_genres
JOIN loaded_movies USING (movie_id)
JOIN loaded_genres USING (genre_id)
UNION ALL
SELECT 'fact_viewlog', count(*)
FROM view_logs
JOIN loaded_movies USING (movie_id)
JOIN viewers USING (user_id)
WHERE year(view_date) IN (2024, 2025)
