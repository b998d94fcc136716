SELECT
    movie_id,
    title,
    release_date,
    vote_average,
    string_agg(genre_name, ', ' ORDER BY genre_name) AS genres,
    count(genre_name) AS genre_count,
    CASE
        WHEN vote_average >= 8 THEN 'Excellent'
        WHEN vote_average >= 7 THEN 'Good'
        WHEN vote_average >= 6 THEN 'Average'
        ELSE 'Poor'
    END AS rating_category
FROM movies
LEFT JOIN @movie_genre_names USING (movie_id, title)
GROUP BY movie_id, title, release_date, vote_average
