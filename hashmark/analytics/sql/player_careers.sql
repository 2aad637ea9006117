-- uses: player_statistics
SELECT * EXCLUDE (grain, season, week, game_id, team_id, opponent_team_id,
                  position, position_group, headshot_url, team_abbr)
FROM player_statistics WHERE grain = 'career'
