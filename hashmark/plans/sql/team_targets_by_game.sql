-- uses: receiving_by_game
SELECT game_id, team_id, sum(targets)::BIGINT AS team_targets, sum(receiving_air_yards)::BIGINT AS team_air_yards
FROM receiving_by_game GROUP BY ALL
