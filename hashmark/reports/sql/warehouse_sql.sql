-- uses: clean_plays, dim_game, dim_team, dim_player
WITH described AS (
    SELECT season, is_explosive, epa,
           (SELECT roof FROM dim_game WHERE dim_game.game_id = clean_plays.game_id) AS roof,
           (SELECT team_division FROM dim_team WHERE team_id = posteam_team_id) AS offense_division,
           (SELECT team_division FROM dim_team WHERE team_id = defteam_team_id) AS defense_division,
           (SELECT position_group FROM dim_player
            WHERE player_id = coalesce(rusher_player_id, receiver_player_id, passer_player_id)) AS position_group
    FROM clean_plays WHERE is_scrimmage_play = 1
)
SELECT season, roof, offense_division, defense_division, position_group,
       count(*) AS plays, sum(is_explosive)::BIGINT AS explosives, sum(epa) / count(*) AS epa_per_play
FROM described GROUP BY ALL
