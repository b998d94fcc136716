SELECT
    row_number() OVER (ORDER BY popularity DESC NULLS LAST, movie_id)::INT AS place,
    movie_id,
    title,
    release_date,
    vote_average,
    popularity
FROM movies
QUALIFY place <= 5
