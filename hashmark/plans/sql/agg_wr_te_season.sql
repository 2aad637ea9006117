-- uses: player_statistics
SELECT season, season_type, player_id, player_name, position, team_id, team_abbr, headshot_url, games,
       targets, receptions, catch_rate, receiving_yards, yards_per_reception, yards_per_target, receiving_tds,
       receiving_air_yards, average_depth_of_target, receiving_yards_after_catch, receiving_first_downs,
       receiving_epa, receiving_epa_per_target, target_share, air_yards_share, receptions_20_plus, carries,
       rushing_yards, scrimmage_yards, total_tds, total_epa
FROM player_statistics WHERE grain = 'season' AND position_group IN ('WR', 'TE')
