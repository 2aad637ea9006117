-- uses: clean_plays
WITH production AS (
    SELECT game_id, fixed_drive, first(posteam_team_id ORDER BY play_id) AS team_id,
           first(yardline_100 ORDER BY play_id) AS start_yardline,
           count(*) AS plays, sum(yards_gained)::BIGINT AS yards, sum(epa) AS epa
    FROM clean_plays WHERE is_scrimmage_play = 1 GROUP BY ALL
), endings AS (
    SELECT game_id, fixed_drive, max(drive_time_of_possession_sec) AS possession_sec,
           ['turnover', 'touchdown', 'safety', 'field_goal_attempt', 'punt', 'downs', 'other'][min(
               CASE WHEN 1 IN (interception, fumble_lost) THEN 1 WHEN 1 IN (pass_touchdown, rush_touchdown) THEN 2
                    WHEN safety = 1 THEN 3 WHEN field_goal_attempt = 1 THEN 4 WHEN punt_attempt = 1 THEN 5
                    WHEN fourth_down_failed = 1 THEN 6 ELSE 7 END)] AS outcome
    FROM clean_plays GROUP BY game_id, fixed_drive
)
SELECT * FROM production JOIN endings USING (game_id, fixed_drive)
