-- Each season's newest schedule snapshot, with any reason to reject a row.
WITH current AS (
    SELECT * FROM schedules QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY season) ORDER BY ALL NULLS FIRST
), sorted AS (
    SELECT *, row_number() OVER () AS position FROM current
)
SELECT * EXCLUDE (position), row_number() OVER (PARTITION BY game_id ORDER BY position)::INT AS key_rank,
       CASE WHEN game_id IS NULL THEN 'missing_key'
            WHEN key_rank > 1 THEN 'duplicate_key'
            WHEN NOT coalesce(season BETWEEN 1999 AND 2100 AND week BETWEEN 1 AND 23, false) THEN 'failed_rule'
       END AS quarantine_reason
FROM sorted
