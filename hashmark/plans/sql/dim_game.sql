-- uses: silver_games
SELECT game_id, season, game_type, week, gameday, weekday, kickoff_ts,
       home_team_id, home_team AS home_team_abbr, home_score, away_team_id, away_team AS away_team_abbr, away_score,
       result, total, overtime, spread_line, total_line, div_game, location, roof, surface, temp, wind, stadium,
       home_coach, away_coach, home_qb_name, away_qb_name, referee,
       home_score IS NOT NULL AND away_score IS NOT NULL AS is_completed
FROM silver_games
