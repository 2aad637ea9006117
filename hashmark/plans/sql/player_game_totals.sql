-- The additive measures per player and game.
-- uses: passing_by_game, rushing_by_game, receiving_by_game, team_targets_by_game
WITH roles AS (
    FROM passing_by_game UNION ALL BY NAME FROM rushing_by_game UNION ALL BY NAME FROM receiving_by_game
), totals AS (
    SELECT season, season_type, week, game_id, player_id, team_id, opponent_team_id,
           coalesce(max(COLUMNS(
               * EXCLUDE (season, season_type, week, game_id, player_id, team_id, opponent_team_id))), 0) AS '\0'
    FROM roles GROUP BY ALL
)
SELECT totals.*, team_targets, team_air_yards FROM totals LEFT JOIN team_targets_by_game USING (game_id, team_id)
