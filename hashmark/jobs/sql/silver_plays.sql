-- uses: clean_plays
SELECT game_id, play_id, season, week, season_type, game_date, home_team, away_team, posteam, defteam, play_type,
       passer_player_id, rusher_player_id, receiver_player_id, down, ydstogo, yardline_100, yards_gained,
       passing_yards, rushing_yards, receiving_yards, air_yards, yards_after_catch, posteam_timeouts_remaining,
       defteam_timeouts_remaining, pass, rush, sack, success, complete_pass, incomplete_pass, interception,
       fumble_lost, two_point_attempt, pass_touchdown, rush_touchdown, first_down, first_down_pass, first_down_rush,
       third_down_converted, third_down_failed, goal_to_go, epa, qb_epa, cpoe, comp_air_epa, comp_yac_epa,
       home_wp_post, away_wp_post, xyac_median_yardage, drive_time_of_possession, play_desc, ingest_date,
       drive_time_of_possession_sec, posteam_team_id, defteam_team_id, home_team_id, away_team_id
FROM clean_plays
