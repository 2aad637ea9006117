-- uses: clean_plays
WITH sides AS (
    SELECT *, 'off' AS side, posteam_team_id AS team_id FROM clean_plays
    UNION ALL SELECT *, 'def', defteam_team_id FROM clean_plays
)
SELECT season, season_type, week, game_id, side, team_id,
       count(*) AS plays, sum(pass)::BIGINT AS dropbacks, sum(rush)::BIGINT AS rushes,
       sum(epa) AS epa, sum(success)::BIGINT AS successes,
       sum(CASE pass WHEN 1 THEN epa ELSE 0 END) AS pass_epa, sum(CASE rush WHEN 1 THEN epa ELSE 0 END) AS rush_epa,
       sum(CASE pass WHEN 1 THEN success ELSE 0 END)::BIGINT AS pass_successes,
       sum(CASE rush WHEN 1 THEN success ELSE 0 END)::BIGINT AS rush_successes,
       sum(yards_gained)::BIGINT AS yards,
       sum(CASE pass WHEN 1 THEN yards_gained ELSE 0 END)::BIGINT AS pass_yards,
       sum(CASE rush WHEN 1 THEN yards_gained ELSE 0 END)::BIGINT AS rush_yards,
       sum(is_explosive)::BIGINT AS explosives,
       (ifnull(sum(interception), 0) + ifnull(sum(fumble_lost), 0))::BIGINT AS turnovers,
       sum(sack)::BIGINT AS sacks, sum(first_down)::BIGINT AS first_downs,
       sum(third_down_converted::INT + third_down_failed)::BIGINT AS third_downs,
       sum(third_down_converted)::BIGINT AS third_down_conversions
FROM sides WHERE is_scrimmage_play = 1 GROUP BY ALL
