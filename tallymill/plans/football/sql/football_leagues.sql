SELECT listed_id AS league_id, entry ->> 'strLeague' AS league_name, entry ->> 'strSport' AS sport
FROM (SELECT *, try_cast(entry ->> 'idLeague' AS BIGINT) AS listed_id FROM @response_entries)
WHERE endpoint = 'leagues' AND (entry ->> 'idLeague') ~ '^-?[0-9]+$' AND listed_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY listed_id ORDER BY fetched_at DESC, response_id DESC, entry_no DESC
) = 1
