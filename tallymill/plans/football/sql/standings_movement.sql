WITH snapshots AS (
    SELECT
        response_id,
        row_number() OVER (PARTITION BY league_id ORDER BY fetched_at DESC, response_id DESC) AS age
    FROM @usable_responses
    WHERE endpoint = 'standings' AND league_id IS NOT NULL AND len(entries) > 0
),
lines AS (
    SELECT *
    FROM @football_standings_export
    JOIN snapshots USING (response_id)
    WHERE team IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY response_id, team ORDER BY entry_no) = 1
)
SELECT
    league_id,
    team,
    latest.team_rank,
    latest.points,
    earlier.team_rank::BIGINT - latest.team_rank AS places_gained,
    latest.points::BIGINT - earlier.points AS points_gained
FROM (SELECT * FROM lines WHERE age = 1) AS latest
LEFT JOIN (SELECT * FROM lines WHERE age = 2) AS earlier USING (league_id, team)
