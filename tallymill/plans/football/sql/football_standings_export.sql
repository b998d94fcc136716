WITH lines AS (
    SELECT
        *,
        [
            CASE WHEN text ~ '^-?[0-9]+$' THEN try_cast(text AS INT) END
            FOR text IN json_extract_string(entry, [
                'intRank', 'intPoints', 'intPlayed', 'intWin', 'intDraw', 'intLoss',
                'intGoalsFor', 'intGoalsAgainst', 'intGoalDifference'
            ])
        ] AS figures
    FROM @response_entries
    WHERE endpoint = 'standings'
)
SELECT
    response_id,
    entry_no,
    league_id,
    figures[1] AS team_rank,
    entry ->> 'strTeam' AS team,
    figures[2] AS points,
    figures[3] AS played,
    figures[4] AS won,
    figures[5] AS drawn,
    figures[6] AS lost,
    figures[7] AS goals_for,
    figures[8] AS goals_against,
    figures[9] AS goal_difference
FROM lines
