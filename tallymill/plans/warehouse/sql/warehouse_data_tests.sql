WITH mart AS @movie_with_genre,
cells (model, column_name, value) AS (
    SELECT 'dim_movie', 'movie_id', movie_id::VARCHAR FROM movies
    UNION ALL SELECT 'dim_movie', 'title', title FROM movies
    UNION ALL SELECT 'dim_movie', 'vote_average', vote_average::VARCHAR FROM movies
    UNION ALL SELECT 'dim_genre', 'genre_id', genre_id::VARCHAR FROM genres
    UNION ALL SELECT 'dim_genre', 'genre_name', genre_name FROM genres
    UNION ALL SELECT 'dim_user', 'user_id', user_id::VARCHAR FROM viewers
    UNION ALL SELECT 'dim_user', 'username', username FROM viewers
    UNION ALL SELECT 'movie_with_genre', 'movie_id', movie_id::VARCHAR FROM mart
    UNION ALL SELECT 'movie_with_genre', 'genres', genres FROM mart
    UNION ALL SELECT 'movie_with_genre', 'rating_category', rating_category FROM mart
),
declared (model, column_name, test_names) AS (
    VALUES
        ('dim_movie', 'movie_id', ['unique', 'not_null']),
        ('dim_movie', 'title', ['not_null']),
        ('dim_movie', 'vote_average', ['not_null']),
        ('dim_genre', 'genre_id', ['unique', 'not_null']),
        ('dim_genre', 'genre_name', ['not_null']),
        ('dim_user', 'user_id', ['unique', 'not_null']),
        ('dim_user', 'username', ['not_null']),
        ('movie_with_genre', 'movie_id', ['unique', 'not_null']),
        ('movie_with_genre', 'genres', ['not_null']),
        ('movie_with_genre', 'rating_category', ['not_null', 'accepted_values'])
)
SELECT
    model,
    column_name,
    test_name,
    CASE test_name
        WHEN 'unique' THEN count(value) FILTER (times > 1)
        WHEN 'not_null' THEN coalesce(max(times) FILTER (value IS NULL), 0)
        ELSE count(*) FILTER (value NOT IN ('Excellent', 'Good', 'Average', 'Poor'))
    END AS failures,
    failures = 0 AS passed
FROM (SELECT model, column_name, unnest(test_names) AS test_name FROM declared)
LEFT JOIN (SELECT *, count(*) AS times FROM cells GROUP BY ALL) USING (model, column_name)
GROUP BY model, column_name, test_name
