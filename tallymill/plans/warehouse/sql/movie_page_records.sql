-- Every record of the movie pages, typed, with the first reason why it would not load.
WITH typed AS (
    SELECT
        fetched_at,
        response_id,
        entry_no,
        page_no,
        id AS movie_id,
        CASE json_type(entry, 'title') WHEN 'VARCHAR' THEN entry ->> 'title' END AS title,
        CASE json_type(entry, 'original_title') WHEN 'VARCHAR' THEN entry ->> 'original_title' END
            AS original_title,
        CASE WHEN length(day) = 10 AND try_cast(day AS DATE)::VARCHAR = day THEN day::DATE END
            AS release_date,
        CASE coalesce(json_type(entry, 'overview'), 'absent')
            WHEN 'absent' THEN ''
            WHEN 'VARCHAR' THEN entry ->> 'overview'
        END AS overview,
        try_cast(coalesce((entry -> 'popularity')::VARCHAR, json_type(entry, 'popularity'), '0')
            AS DECIMAL(10, 3)) AS popularity,
        try_cast(coalesce((entry -> 'vote_average')::VARCHAR, json_type(entry, 'vote_average'), '0')
            AS DECIMAL(3, 1)) AS vote_average,
        CASE
            WHEN json_type(entry, 'vote_count') IS NULL THEN 0
            WHEN json_type(entry, 'vote_count') LIKE '%BIGINT' THEN try_cast(entry ->> 'vote_count' AS BIGINT)
        END AS vote_count,
        CASE coalesce(json_type(entry, 'adult'), 'absent')
            WHEN 'absent' THEN false
            WHEN 'BOOLEAN' THEN (entry ->> 'adult') = 'true'
        END AS adult,
        entry
    FROM (SELECT *, entry ->> 'release_date' AS day FROM @response_entries)
    WHERE endpoint = 'movie_page'
)
SELECT
    * EXCLUDE (entry),
    CASE
        WHEN (entry ->> 'id') IS NULL THEN 'missing_movie_id'
        WHEN (entry ->> 'title') IS NULL THEN 'missing_title'
        WHEN NOT json_exists(entry, 'original_title') THEN 'missing_original_title'
        WHEN movie_id IS NULL THEN 'bad_movie_id'
        WHEN title IS NULL THEN 'bad_title'
        WHEN original_title IS NULL AND (entry ->> 'original_title') IS NOT NULL THEN 'bad_original_title'
        WHEN release_date IS NULL AND (entry ->> 'release_date') <> '' THEN 'bad_release_date'
        WHEN overview IS NULL AND (entry ->> 'overview') IS NOT NULL THEN 'bad_overview'
        WHEN popularity IS NULL AND (entry ->> 'popularity') IS NOT NULL THEN 'bad_popularity'
        WHEN vote_average IS NULL AND (entry ->> 'vote_average') IS NOT NULL THEN 'bad_vote_average'
        WHEN vote_count IS NULL AND (entry ->> 'vote_count') IS NOT NULL THEN 'bad_vote_count'
        WHEN adult IS NULL AND (entry ->> 'adult') IS NOT NULL THEN 'bad_adult'
        WHEN length(title) > 255 THEN 'long_title'
        WHEN length(original_title) > 255 THEN 'long_original_title'
    END AS reject_reason
FROM typed
