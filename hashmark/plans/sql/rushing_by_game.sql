-- uses: clean_plays
SELECT season, season_type, week, game_id, rusher_player_id AS player_id,
       posteam_team_id AS team_id, defteam_team_id AS opponent_team_id,
       count(*) AS carries, sum(rushing_yards)::BIGINT AS rushing_yards, sum(rush_touchdown)::BIGINT AS rushing_tds,
       sum(first_down_rush)::BIGINT AS rushing_first_downs, sum(epa) AS rushing_epa,
       sum(success)::BIGINT AS rushing_successes, count(*) FILTER (rushing_yards >= 10) AS rushes_10_plus
FROM clean_plays
WHERE play_type IN ('run', 'qb_kneel') AND ifnull(two_point_attempt, 0) = 0 AND rusher_player_id IS NOT NULL
GROUP BY ALL
