SELECT
    response_id,
    entry_no,
    CASE WHEN length(day) = 10 AND try_cast(day AS DATE)::VARCHAR = day THEN day::DATE END AS match_date,
    CASE WHEN json_exists(entry, 'strTime') THEN entry ->> 'strTime' ELSE '' END AS match_time,
    entry ->> 'strHomeTeam' AS home_team,
    entry ->> 'strAwayTeam' AS away_team,
    CASE WHEN json_exists(entry, 'strVenue') THEN entry ->> 'strVenue' ELSE '' END AS venue,
    CASE WHEN json_exists(entry, 'strLeague') THEN entry ->> 'strLeague' ELSE '' END AS league_name
FROM (SELECT *, entry ->> 'dateEvent' AS day FROM @response_entries)
WHERE endpoint = 'fixtures'
    AND list_has_all(json_keys(entry), ['dateEvent', 'strHomeTeam', 'strAwayTeam'])
