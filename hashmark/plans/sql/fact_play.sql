-- uses: clean_plays, silver_plays
SELECT silver_plays.* EXCLUDE (drive_time_of_possession), is_scrimmage_play, is_explosive
FROM silver_plays JOIN clean_plays USING (game_id, play_id)
