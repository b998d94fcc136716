WITH orphans (child_table, child_column, missing_key) AS (
    SELECT 'movie_genres', 'movie_id', movie_id::VARCHAR FROM movie_genres ANTI JOIN movies USING (movie_id)
    UNION ALL
    SELECT 'movie_genres', 'genre_id', genre_id::VARCHAR FROM movie_genres ANTI JOIN genres USING (genre_id)
    UNION ALL
    SELECT 'view_logs', 'movie_id', movie_id::VARCHAR FROM view_logs ANTI JOIN movies USING (movie_id)
    UNION ALL
    SELECT 'view_logs', 'user_id', user_id::VARCHAR FROM view_logs ANTI JOIN viewers USING (user_id)
    UNION ALL
    SELECT 'view_logs', 'view_date', view_date::VARCHAR
    FROM view_logs
    WHERE year(view_date) NOT IN (2024, 2025)
)
SELECT *, count(*) AS orphan_rows FROM orphans GROUP BY ALL
