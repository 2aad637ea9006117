-- Each season's newest play snapshot, uncast, with every row's rank in its key and any reason to reject it.
-- uses: judged_snapshots
WITH current AS (
    SELECT * EXCLUDE (snapshot_rank, snapshot_reason) FROM judged_snapshots
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY season)
)
SELECT *,
       row_number() OVER (PARTITION BY game_id, try_cast(trunc(play_id) AS BIGINT) ORDER BY position)::INT AS key_rank,
       CASE WHEN game_id IS NULL OR try_cast(trunc(play_id) AS BIGINT) IS NULL THEN 'missing_key'
            WHEN key_rank > 1 THEN 'duplicate_key'
            WHEN NOT coalesce(season BETWEEN 1999 AND 2100 AND week BETWEEN 1 AND 23, false) THEN 'failed_rule'
       END AS quarantine_reason
FROM current
