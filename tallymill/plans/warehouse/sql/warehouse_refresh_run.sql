WITH summaries AS (
    SELECT
        'fact_viewlog' AS model,
        count(*) AS record_count,
        sum(rating)::DECIMAL(20, 1) AS rating_sum,
        sum(view_count)::BIGINT AS view_count_sum,
        max(created_at) AS latest_created_at
    FROM @incremental_view_facts
    UNION ALL BY NAME
    SELECT model, record_count FROM @export_models WHERE model <> 'fact_viewlog'
)
SELECT
    *,
    CASE model
        WHEN 'dim_movie' THEN (SELECT count(*) FROM movies WHERE vote_average IS NULL)
        WHEN 'movie_with_genre' THEN (SELECT count(*) FROM @movie_with_genre WHERE genre_count = 0)
        ELSE 0
    END AS test_failures
FROM summaries
