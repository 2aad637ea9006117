-- uses: agg_player_game
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY season, week, game_id, team_id) AS n
    FROM agg_player_game WHERE team_id IS NOT NULL
), islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY player_id, team_id ORDER BY n) AS island FROM numbered
)
SELECT player_id, row_number() OVER (PARTITION BY player_id ORDER BY min(n))::INT AS stint, team_id,
       arg_min(season, n) AS first_season, arg_min(week, n) AS first_week,
       arg_max(season, n) AS last_season, arg_max(week, n) AS last_week, count(DISTINCT game_id) AS games,
       sum(scrimmage_yards)::BIGINT AS scrimmage_yards, sum(total_epa) AS total_epa
FROM islands GROUP BY player_id, team_id, island
