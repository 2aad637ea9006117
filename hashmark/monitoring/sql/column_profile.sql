WITH doubles AS (
    SELECT * EXCLUDE (game_id, season, week, season_type, game_date, home_team, away_team, posteam, defteam, play_type,
                      passer_player_id, rusher_player_id, receiver_player_id, drive_time_of_possession, play_desc,
                      ingest_date)
    FROM pbp
), cells AS (
    SELECT *, CASE WHEN isfinite(cell) THEN cell END AS number
    FROM doubles UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) - count(cell) AS null_count, count(cell) - count(number) AS non_finite_count,
       count(DISTINCT number) AS distinct_count, count(*) FILTER (number <> trunc(number)) AS fractional_count,
       min(number) AS min_value, max(number) AS max_value,
       CASE WHEN min_value IS NULL OR fractional_count > 0 OR non_finite_count > 0 THEN 'double'
            WHEN bool_and(number IN (0, 1)) THEN 'tinyint'
            WHEN count(try_cast(number AS INT)) = count(number) THEN 'int'
            WHEN count(try_cast(number AS BIGINT)) = count(number) THEN 'bigint'
            ELSE 'double' END AS suggested_type
FROM cells GROUP BY column_name
