-- uses: player_statistics
SELECT * EXCLUDE (grain, games, first_season, last_season, seasons, franchises,
                  passing_first_downs, rushing_first_downs, receiving_first_downs, headshot_url)
FROM player_statistics WHERE grain = 'game'
