SELECT
    row_number() OVER (ORDER BY count(*) DESC, genre_name)::INT AS place,
    genre_name,
    count(*) AS movie_count
FROM movie_genres
JOIN genres USING (genre_id)
GROUP BY genre_name
QUALIFY place <= 5
