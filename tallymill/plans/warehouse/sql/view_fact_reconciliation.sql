SELECT
    source.view_id,
    if(kept.view_id IS NULL, 'missing', 'stale') AS finding,
    CASE WHEN kept.view_id IS NOT NULL THEN concat_ws(
        ',',
        CASE WHEN kept.created_at IS DISTINCT FROM source.created_at THEN 'created_at' END,
        CASE WHEN kept.movie_id IS DISTINCT FROM source.movie_id THEN 'movie_id' END,
        CASE WHEN kept.rating IS DISTINCT FROM source.rating THEN 'rating' END,
        CASE WHEN kept.user_id IS DISTINCT FROM source.user_id THEN 'user_id' END,
        CASE WHEN kept.view_count IS DISTINCT FROM source.view_count THEN 'view_count' END,
        CASE WHEN kept.view_date IS DISTINCT FROM source.view_date THEN 'view_date' END
    ) END AS changed_columns,
    kept.created_at AS stored_created_at,
    source.created_at AS source_created_at
FROM @stream_view_merge AS source
LEFT JOIN @incremental_view_facts AS kept ON kept.view_id = source.view_id
WHERE changed_columns IS DISTINCT FROM ''
