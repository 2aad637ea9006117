-- The clean plays at full width, with the play classes of the fact.
-- uses: ranked_plays, silver_teams
WITH typed AS (
    SELECT game_id, trunc(play_id)::BIGINT AS play_id, season, week, season_type,
           CASE WHEN regexp_full_match(game_date, '\d{4}-\d\d-\d\d') THEN try_cast(game_date AS DATE) END AS game_date,
           home_team, away_team, posteam, defteam, play_type, passer_player_id, rusher_player_id, receiver_player_id,
           try_cast(trunc(COLUMNS([
               'qtr', 'game_seconds_remaining', 'half_seconds_remaining', 'fixed_drive', 'down', 'ydstogo',
               'yardline_100', 'yards_gained', 'passing_yards', 'rushing_yards', 'receiving_yards', 'air_yards',
               'yards_after_catch', 'penalty_yards', 'kick_distance', 'posteam_timeouts_remaining',
               'defteam_timeouts_remaining', 'posteam_score', 'defteam_score', 'score_differential',
               'posteam_score_post', 'defteam_score_post', 'total_home_score', 'total_away_score'
           ])) AS INT) AS '\0',
           try_cast(trunc(COLUMNS([
               'pass', 'rush', 'sack', 'success', 'complete_pass', 'incomplete_pass', 'interception', 'fumble',
               'fumble_lost', 'two_point_attempt', 'pass_touchdown', 'rush_touchdown', 'return_touchdown',
               'touchdown', 'safety', 'first_down', 'first_down_pass', 'first_down_rush', 'first_down_penalty',
               'third_down_converted', 'third_down_failed', 'fourth_down_converted', 'fourth_down_failed',
               'goal_to_go', 'shotgun', 'no_huddle', 'qb_dropback', 'qb_scramble', 'qb_spike', 'qb_kneel', 'qb_hit',
               'penalty', 'timeout', 'punt_attempt', 'kickoff_attempt', 'field_goal_attempt', 'extra_point_attempt',
               'special_teams_play'
           ])) AS TINYINT) AS '\0',
           epa, qb_epa, cpoe, comp_air_epa, comp_yac_epa, home_wp_post, away_wp_post, xyac_median_yardage,
           drive_time_of_possession, play_desc, ingest_date,
           try_cast(
               try_cast(regexp_extract(drive_time_of_possession, '^ *([+-]?\d+) *:', 1) AS HUGEINT) * 60
               + try_cast(regexp_extract(drive_time_of_possession, '^[^:]*: *([+-]?\d+) *(:|$)', 1) AS HUGEINT) AS INT
           ) AS drive_time_of_possession_sec
    FROM ranked_plays WHERE quarantine_reason IS NULL
)
SELECT typed.*,
       (SELECT team_id FROM silver_teams WHERE team_abbr = posteam) AS posteam_team_id,
       (SELECT team_id FROM silver_teams WHERE team_abbr = defteam) AS defteam_team_id,
       (SELECT team_id FROM silver_teams WHERE team_abbr = home_team) AS home_team_id,
       (SELECT team_id FROM silver_teams WHERE team_abbr = away_team) AS away_team_id,
       (CASE WHEN two_point_attempt <> 0 THEN 0 WHEN play_type IN ('pass', 'run') THEN 1 ELSE 0 END)::TINYINT
           AS is_scrimmage_play,
       (CASE WHEN two_point_attempt <> 0 OR play_type NOT IN ('pass', 'run') THEN 0
             WHEN pass = 1 AND yards_gained >= 20 OR rush = 1 AND yards_gained >= 10 THEN 1
             ELSE 0 END)::TINYINT AS is_explosive
FROM typed
