WITH counts AS (
    SELECT 'dim_movie' AS model, count(*) AS row_count,
        count(COLUMNS(* EXCLUDE (overview, adult, created_at)))
    FROM movies
    UNION ALL BY NAME
    SELECT 'dim_genre' AS model, count(*) AS row_count, count(COLUMNS(* EXCLUDE created_at)) FROM genres
    UNION ALL BY NAME
    SELECT 'dim_user' AS model, count(*) AS row_count, count(COLUMNS(*)) FROM viewers
    UNION ALL BY NAME
    SELECT 'dim_date' AS model, count(*) AS row_count, count(COLUMNS(*)) FROM @calendar_days
    UNION ALL BY NAME
    SELECT 'movie_genre' AS model, count(*) AS row_count, count(COLUMNS(*)) FROM movie_genres
    UNION ALL BY NAME
    SELECT 'fact_viewlog' AS model, count(*) AS row_count, count(COLUMNS(*)) FROM view_logs
    UNION ALL BY NAME
    SELECT 'movie_with_genre' AS model, count(*) AS row_count, count(COLUMNS(*)) FROM @movie_with_genre
)
SELECT model, column_name, row_count, row_count - filled AS null_count
FROM counts UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (model, row_count))))
