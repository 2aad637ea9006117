-- uses: clean_plays, agg_player_season, dim_player
WITH newest AS (
    FROM laterals QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY season)
), winners AS (
    SELECT * EXCLUDE (season, ingest_date) FROM newest
    QUALIFY row_number() OVER (
        PARTITION BY game_id, play_id
        ORDER BY season, lateral_receiver_player_id NULLS FIRST, lateral_rusher_player_id NULLS FIRST,
                 lateral_receiving_yards NULLS FIRST, lateral_rushing_yards NULLS FIRST) = 1
), plays AS (
    FROM clean_plays JOIN winners USING (game_id, play_id) WHERE coalesce(two_point_attempt, 0) = 0
), moves AS (
    SELECT season, season_type, receiver_player_id AS giver, lateral_receiver_player_id AS taker,
           lateral_receiving_yards AS receiving, 0 AS rushing
    FROM plays WHERE play_type = 'pass' AND sack = 0
    UNION ALL
    SELECT season, season_type, rusher_player_id, lateral_rusher_player_id, 0, lateral_rushing_yards
    FROM plays WHERE play_type IN ('run', 'qb_kneel')
), nets AS (
    SELECT season, season_type, if(sign = 1, taker, giver) AS player_id,
           sum(sign * receiving)::BIGINT AS receiving, sum(sign * rushing)::BIGINT AS rushing
    FROM moves, (VALUES (1), (-1)) AS sides(sign)
    WHERE giver IS NOT NULL AND taker IS NOT NULL AND receiving + rushing IS NOT NULL
    GROUP BY ALL
), entries AS (
    FROM nets
    UNION ALL BY NAME
    SELECT season, season_type, player_id, receiving_yards AS caught, rushing_yards AS carried FROM agg_player_season
)
SELECT season, season_type, player_id, player_name,
       coalesce(sum(receiving), 0)::BIGINT AS net_lateral_receiving,
       coalesce(sum(rushing), 0)::BIGINT AS net_lateral_rushing,
       coalesce(sum(caught), 0)::BIGINT + net_lateral_receiving AS receiving_yards,
       coalesce(sum(carried), 0)::BIGINT + net_lateral_rushing AS rushing_yards,
       receiving_yards + rushing_yards AS scrimmage_yards
FROM entries LEFT JOIN dim_player USING (player_id)
GROUP BY season, season_type, player_id, player_name
