SELECT 'movies' AS table_name, count(*) AS row_count FROM movies
UNION ALL SELECT 'genres', count(*) FROM genres
UNION ALL SELECT 'movie_genres', count(*) FROM movie_genres
UNION ALL SELECT 'viewers', count(*) FROM viewers
UNION ALL SELECT 'view_logs', count(*) FROM view_logs
UNION ALL SELECT 'calendar', count(*) FROM @calendar_days
