SELECT movie_id, genre_id
FROM @listed_movie_genres
JOIN movies USING (movie_id)
JOIN genres USING (genre_id)
