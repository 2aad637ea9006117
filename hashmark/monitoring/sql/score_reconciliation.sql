-- uses: clean_plays, dim_game
WITH counted AS (
    SELECT game_id, count(*) AS plays FROM clean_plays GROUP BY ALL
), last_scored AS (
    SELECT game_id, total_home_score AS play_home_score, total_away_score AS play_away_score FROM clean_plays
    WHERE total_home_score IS NOT NULL AND total_away_score IS NOT NULL
    QUALIFY play_id = max(play_id) OVER (PARTITION BY game_id)
)
SELECT game_id, home_score, away_score, play_home_score, play_away_score, coalesce(plays, 0) AS plays,
       CASE WHEN season IS NULL THEN 'unscheduled' WHEN NOT is_completed THEN 'not_final'
            WHEN play_home_score IS NULL THEN 'no_plays'
            WHEN (home_score, away_score) = (play_home_score, play_away_score) THEN 'match'
            ELSE 'mismatch' END AS status
FROM (FROM counted LEFT JOIN last_scored USING (game_id)) FULL JOIN dim_game USING (game_id)
