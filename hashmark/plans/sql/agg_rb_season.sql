-- uses: player_statistics
SELECT season, season_type, player_id, player_name, position, team_id, team_abbr, headshot_url, games,
       carries, rushing_yards, yards_per_carry, rushing_tds, rushing_first_downs, rushing_epa,
       rushing_epa_per_carry, rushing_success_rate, rushes_10_plus, targets, receptions, receiving_yards,
       receiving_tds, receiving_epa, target_share, scrimmage_yards, total_tds, total_epa
FROM player_statistics WHERE grain = 'season' AND position_group = 'RB'
