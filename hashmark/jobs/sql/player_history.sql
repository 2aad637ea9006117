-- uses: player_snapshots
WITH calendar AS (
    SELECT ingest_date, row_number() OVER (ORDER BY ingest_date) AS pull,
           lead(ingest_date) OVER (ORDER BY ingest_date) AS next_date
    FROM (SELECT DISTINCT ingest_date FROM players)
), islands AS (
    SELECT *, pull - row_number() OVER (
        PARTITION BY gsis_id, latest_team, position, jersey_number, status ORDER BY pull) AS island
    FROM player_snapshots JOIN calendar USING (ingest_date)
), runs AS (
    SELECT gsis_id AS player_id, latest_team, position, jersey_number, status, island,
           min(ingest_date) AS valid_from, last(next_date ORDER BY pull) AS valid_to
    FROM islands GROUP BY ALL
)
SELECT player_id, row_number() OVER (PARTITION BY player_id ORDER BY valid_from)::INT AS version,
       latest_team, position, jersey_number, status, valid_from, valid_to, valid_to IS NULL AS is_current
FROM runs
