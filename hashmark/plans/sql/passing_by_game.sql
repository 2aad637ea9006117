-- uses: clean_plays
SELECT season, season_type, week, game_id, passer_player_id AS player_id,
       posteam_team_id AS team_id, defteam_team_id AS opponent_team_id,
       count(*) AS pass_plays, sum(complete_pass::INT + incomplete_pass + interception)::BIGINT AS attempts,
       sum(complete_pass)::BIGINT AS completions, sum(passing_yards)::BIGINT AS passing_yards,
       sum(pass_touchdown)::BIGINT AS passing_tds, sum(interception)::BIGINT AS interceptions,
       sum(sack)::BIGINT AS sacks, sum(CASE sack WHEN 1 THEN yards_gained ELSE 0 END)::BIGINT AS sack_yards_lost,
       (sum(air_yards) FILTER (sack = 0))::BIGINT AS passing_air_yards,
       sum(first_down_pass)::BIGINT AS passing_first_downs, sum(qb_epa) AS passing_epa,
       sum(success)::BIGINT AS passing_successes, sum(cpoe) AS cpoe_total, count(cpoe) AS cpoe_plays
FROM clean_plays
WHERE play_type IN ('pass', 'qb_spike') AND ifnull(two_point_attempt, 0) = 0 AND passer_player_id IS NOT NULL
GROUP BY ALL
