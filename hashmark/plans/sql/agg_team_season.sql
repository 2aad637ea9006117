-- uses: team_statistics
SELECT * EXCLUDE (grain, week, game_id, gameday, is_completed, is_home, opponent_team_id, off_yards, def_yards),
       off_yards / games AS off_yards_per_game, def_yards / games AS def_yards_per_game,
       points_for / games AS points_for_per_game, points_against / games AS points_against_per_game
FROM team_statistics WHERE grain = 'season'
