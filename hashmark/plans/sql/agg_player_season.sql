-- uses: player_statistics
SELECT * EXCLUDE (grain, week, game_id, opponent_team_id, first_season, last_season, seasons, franchises,
                  passing_first_downs, rushing_first_downs, receiving_first_downs)
FROM player_statistics WHERE grain = 'season'
