-- Every raw play with blanks nulled, its position when whole rows are sorted, and its verdict within its snapshot.
WITH blanked AS (
    SELECT * REPLACE (nullif(posteam, '') AS posteam, nullif(defteam, '') AS defteam,
                      nullif(home_team, '') AS home_team, nullif(away_team, '') AS away_team)
    FROM pbp ORDER BY ALL NULLS FIRST
), sorted AS (
    SELECT *, row_number() OVER () AS position FROM blanked
)
SELECT *,
       row_number() OVER (
           PARTITION BY season, ingest_date, game_id, try_cast(trunc(play_id) AS BIGINT) ORDER BY position
       ) AS snapshot_rank,
       CASE WHEN game_id IS NULL OR try_cast(trunc(play_id) AS BIGINT) IS NULL THEN 'missing_key'
            WHEN snapshot_rank > 1 THEN 'duplicate_key'
            WHEN NOT coalesce(season BETWEEN 1999 AND 2100 AND week BETWEEN 1 AND 23, false) THEN 'failed_rule'
       END AS snapshot_reason
FROM sorted
