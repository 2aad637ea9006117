-- uses: clean_plays
WITH verdicts AS (
    SELECT season,
           pass::INT + rush = 1 AS dropback_or_designed_run,
           if(play_type = 'pass', complete_pass::INT + incomplete_pass + interception + sack = 1, true)
               AS pass_has_one_result,
           if(play_type = 'pass', passer_player_id IS NOT NULL, true) AS pass_has_a_passer,
           if(play_type = 'run', rusher_player_id IS NOT NULL, true) AS run_has_a_rusher,
           if(complete_pass = 1, receiver_player_id IS NOT NULL, true) AS catch_has_a_receiver,
           if(complete_pass = 1, abs(comp_air_epa + comp_yac_epa - epa) <= 1e-3, true)
               AS catch_value_splits_into_throw_and_run,
           success = (epa > 0)::INT AS success_means_positive_epa,
           CASE posteam WHEN home_team THEN defteam = away_team WHEN away_team THEN defteam = home_team END
               AS sides_are_the_teams_of_the_game
    FROM clean_plays WHERE is_scrimmage_play = 1
)
SELECT season, rule_name, count(*) AS rows_checked, count(*) - count(*) FILTER (holds) AS violations
FROM verdicts UNPIVOT INCLUDE NULLS (holds FOR rule_name IN (COLUMNS(* EXCLUDE (season)))) GROUP BY ALL
