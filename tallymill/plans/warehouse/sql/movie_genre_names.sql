SELECT movie_id, genre_id, title, genre_name
FROM movie_genres
JOIN movies USING (movie_id)
JOIN genres USING (genre_id)
