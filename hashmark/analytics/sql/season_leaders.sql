-- uses: agg_player_season
SELECT season, category, player_id, player_name, team_abbr, stat_value,
       rank() OVER (PARTITION BY season, category ORDER BY stat_value DESC)::INT AS leader_rank
FROM (UNPIVOT agg_player_season ON passing_yards, rushing_yards, receiving_yards, total_tds
      INTO NAME category VALUE stat_value)
WHERE season_type = 'REG' AND stat_value > 0
QUALIFY leader_rank <= 10
