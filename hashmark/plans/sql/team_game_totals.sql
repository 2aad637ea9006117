-- Offense, defense and outcome per team and game.
-- uses: side_by_game, dim_game
WITH offense AS (
    SELECT season, season_type, week, game_id, team_id,
           COLUMNS(* EXCLUDE (season, season_type, week, game_id, team_id, side)) AS 'off_\0'
    FROM side_by_game WHERE side = 'off'
), defense AS (
    SELECT season, season_type, week, game_id, team_id,
           COLUMNS(* EXCLUDE (season, season_type, week, game_id, team_id, side)) AS 'def_\0'
    FROM side_by_game WHERE side = 'def'
), paired AS (
    FROM offense FULL JOIN defense USING (season, season_type, week, game_id, team_id)
)
SELECT paired.* RENAME (def_turnovers AS def_takeaways), gameday, is_completed, team_id = home_team_id AS is_home,
       CASE WHEN is_home THEN away_team_id ELSE home_team_id END AS opponent_team_id,
       CASE WHEN is_home THEN home_score ELSE away_score END AS points_for,
       CASE WHEN is_home THEN away_score ELSE home_score END AS points_against,
       CASE WHEN is_completed THEN (points_for > points_against)::INT END AS wins,
       CASE WHEN is_completed THEN (points_for < points_against)::INT END AS losses,
       CASE WHEN is_completed THEN (points_for = points_against)::INT END AS ties
FROM paired LEFT JOIN dim_game USING (game_id)
