-- uses: clean_plays, dim_player
WITH pairs AS (
    SELECT season, passer_player_id, receiver_player_id, passer.player_name AS passer_name,
           receiver.player_name AS receiver_name, count(*) AS targets,
           sum(ifnull(complete_pass, 0))::BIGINT AS receptions,
           sum(ifnull(receiving_yards, 0))::BIGINT AS receiving_yards,
           sum(ifnull(pass_touchdown, 0))::BIGINT AS touchdowns, sum(ifnull(epa, 0)) / count(*) AS epa_per_target
    FROM clean_plays
    LEFT JOIN dim_player AS passer ON passer.player_id = passer_player_id
    LEFT JOIN dim_player AS receiver ON receiver.player_id = receiver_player_id
    WHERE play_type = 'pass' AND is_scrimmage_play = 1 AND sack = 0
      AND passer_player_id IS NOT NULL AND receiver_player_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, targets / sum(targets) OVER passer AS passer_share,
       row_number() OVER (passer ORDER BY targets DESC, receiver_player_id)::INT AS target_rank
FROM pairs WINDOW passer AS (PARTITION BY season, passer_player_id)
