-- uses: ranked_games, silver_teams
WITH dated AS (
    SELECT * EXCLUDE (key_rank, quarantine_reason) REPLACE (
        CASE WHEN regexp_full_match(gameday, '\d{4}-\d\d-\d\d') THEN try_cast(gameday AS DATE) END AS gameday)
    FROM ranked_games WHERE quarantine_reason IS NULL
), timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(gametime, '([01]\d|2[0-3]):[0-5]\d')
                THEN gameday + try_cast(gametime AS TIME) END AS wall_clock,
           timezone('America/New_York', wall_clock) AS instant,
           instant - INTERVAL 1 HOUR AS hour_before
    FROM dated
)
SELECT * EXCLUDE (wall_clock, instant, hour_before),
       timezone('UTC', if(timezone('America/New_York', hour_before) = wall_clock, hour_before, instant)) AS kickoff_ts,
       (SELECT team_id FROM silver_teams WHERE team_abbr = home_team) AS home_team_id,
       (SELECT team_id FROM silver_teams WHERE team_abbr = away_team) AS away_team_id
FROM timed
