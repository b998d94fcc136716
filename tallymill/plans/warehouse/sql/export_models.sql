SELECT
    'dim_movie' AS model,
    'movie_id,title,original_title,release_date,popularity,vote_average,vote_count' AS header_line,
    count(*) AS record_count
FROM movies
UNION ALL
SELECT 'dim_genre', 'genre_id,genre_name', count(*) FROM genres
UNION ALL
SELECT 'dim_user', 'user_id,username,age_group,region,created_at', count(*) FROM viewers
UNION ALL
SELECT 'dim_date', 'date_id,year,month,day,quarter,day_of_week,day_name,is_weekend', count(*)
FROM @calendar_days
UNION ALL
SELECT 'movie_genre', 'movie_id,genre_id', count(*) FROM movie_genres
UNION ALL
SELECT 'fact_viewlog', 'view_id,movie_id,user_id,view_date,rating,view_count,created_at', count(*)
FROM view_logs
UNION ALL
SELECT
    'movie_with_genre',
    'movie_id,title,release_date,vote_average,genres,genre_count,rating_category',
    count(*)
FROM movies
