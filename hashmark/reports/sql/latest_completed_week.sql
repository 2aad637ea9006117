-- uses: dim_game
SELECT season, max(CASE WHEN is_completed AND game_type = 'REG' THEN week END) AS week FROM dim_game GROUP BY season
