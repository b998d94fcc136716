SELECT
    date_trunc('month', view_date)::DATE AS month_start,
    region,
    rating_category,
    count(*) AS view_rows,
    sum(rating)::DECIMAL(20, 1) AS rating_sum,
    sum(view_count)::BIGINT AS view_count_sum
FROM @incremental_view_facts
LEFT JOIN viewers USING (user_id)
LEFT JOIN @movie_with_genre USING (movie_id)
GROUP BY ALL
