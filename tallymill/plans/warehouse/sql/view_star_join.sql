SELECT view_id, title, username, view_date, rating, view_count
FROM view_logs
JOIN movies USING (movie_id)
JOIN viewers USING (user_id)
