SELECT
    count(*) AS pair_count,
    count(DISTINCT movie_id) AS movie_count,
    pair_count / nullif(movie_count, 0) AS avg_genres
FROM movie_genres
