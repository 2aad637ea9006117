-- uses: clean_plays, silver_games
WITH play_checks AS (
    SELECT 'plays' AS table_name, season,
           posteam_timeouts_remaining NOT BETWEEN 0 AND 3 AS posteam_timeouts_sane,
           defteam_timeouts_remaining NOT BETWEEN 0 AND 3 AS defteam_timeouts_sane,
           home_wp_post NOT BETWEEN 0 AND 1 AS home_wp_post_in_range,
           away_wp_post NOT BETWEEN 0 AND 1 AS away_wp_post_in_range,
           down NOT BETWEEN 1 AND 4 AS down_in_range,
           yardline_100 NOT BETWEEN 1 AND 99 AS yardline_100_in_range,
           ydstogo NOT BETWEEN 0 AND 99 AS ydstogo_in_range,
           down IS NOT NULL AND coalesce(ydstogo, 0) < 1 AS scrimmage_play_has_distance,
           game_date IS NULL AS game_date_parsed
    FROM clean_plays
), game_checks AS (
    SELECT 'games' AS table_name, season,
           gameday IS NULL AS gameday_parsed, gametime IS NOT NULL AND kickoff_ts IS NULL AS kickoff_parsed
    FROM silver_games
), checks AS (
    FROM play_checks UNPIVOT INCLUDE NULLS (violated FOR rule_name IN (COLUMNS(* EXCLUDE (table_name, season))))
    UNION ALL
    FROM game_checks UNPIVOT INCLUDE NULLS (violated FOR rule_name IN (gameday_parsed, kickoff_parsed))
)
SELECT table_name, season, rule_name, count(*) AS rows_checked, count(*) FILTER (violated) AS violations
FROM checks GROUP BY ALL
