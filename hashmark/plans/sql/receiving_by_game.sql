-- uses: clean_plays
SELECT season, season_type, week, game_id, receiver_player_id AS player_id,
       posteam_team_id AS team_id, defteam_team_id AS opponent_team_id,
       count(*) AS targets, sum(complete_pass)::BIGINT AS receptions, sum(receiving_yards)::BIGINT AS receiving_yards,
       sum(pass_touchdown)::BIGINT AS receiving_tds, sum(air_yards)::BIGINT AS receiving_air_yards,
       sum(yards_after_catch)::BIGINT AS receiving_yards_after_catch,
       sum(first_down_pass)::BIGINT AS receiving_first_downs, sum(epa) AS receiving_epa,
       sum(success)::BIGINT AS receiving_successes, count(*) FILTER (receiving_yards >= 20) AS receptions_20_plus
FROM clean_plays
WHERE play_type = 'pass' AND is_scrimmage_play = 1 AND sack = 0 AND receiver_player_id IS NOT NULL
GROUP BY ALL
