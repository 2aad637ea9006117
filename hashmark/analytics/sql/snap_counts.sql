-- uses: staffed_units, dim_player
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY season, season_type, team_id, side) AS team_snaps FROM staffed_units
)
SELECT season, season_type, team_id, side, player_id, player_name, position, count(DISTINCT game_id) AS games,
       count(*) AS snaps, team_snaps, snaps / team_snaps AS snap_share
FROM (SELECT *, unnest(lineup) AS player_id FROM sized) LEFT JOIN dim_player USING (player_id)
GROUP BY season, season_type, team_id, side, player_id, player_name, position, team_snaps
