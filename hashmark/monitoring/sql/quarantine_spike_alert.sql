-- uses: judged_snapshots
WITH counted AS (
    SELECT season, ingest_date, count(*) AS row_count,
           count(*) FILTER (snapshot_reason = 'missing_key') AS missing_key,
           count(*) FILTER (snapshot_reason = 'duplicate_key') AS duplicate_key,
           count(*) FILTER (snapshot_reason = 'failed_rule') AS failed_rule,
           count(snapshot_reason) / count(*) AS reject_rate
    FROM judged_snapshots GROUP BY ALL
)
SELECT *, lag(reject_rate) OVER (PARTITION BY season ORDER BY ingest_date) AS previous_rate,
       reject_rate > 0.01 OR coalesce(reject_rate > 2 * previous_rate, false) AS is_spike
FROM counted
