-- The counts that the cardinality sketches estimate.
SELECT coalesce(season::VARCHAR, 'all') AS scope, count(*) AS row_count, count(DISTINCT game_id) AS games,
       count(DISTINCT (game_id, play_id)) FILTER (game_id IS NOT NULL AND play_id IS NOT NULL) AS plays,
       list_unique(list(passer_player_id) || list(rusher_player_id) || list(receiver_player_id))::BIGINT AS players
FROM pbp GROUP BY ROLLUP (season)
