-- uses: player_statistics
SELECT season, season_type, player_id, player_name, position, team_id, team_abbr, headshot_url, games,
       pass_plays, attempts, completions, completion_pct, passing_yards, yards_per_attempt, passing_tds,
       interceptions, sacks, sack_yards_lost, passing_air_yards, passing_first_downs, passing_epa,
       passing_epa_per_play, passing_success_rate, cpoe, carries, rushing_yards, rushing_tds, rushing_epa,
       total_tds, total_epa
FROM player_statistics WHERE grain = 'season' AND position_group = 'QB'
