-- uses: snapshot_list
WITH landed AS (
    SELECT * FROM snapshot_list WHERE dataset <> 'participation'
), planned AS (
    SELECT run_date::DATE AS run_date,
           unnest(['pbp', 'schedules', 'players', 'teams', 'nextgen_stats', 'pfr_advstats']) AS name
    FROM (SELECT unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY)) AS run_date FROM landed)
    WHERE dayname(run_date) IN ('Monday', 'Tuesday')
), counted AS (
    SELECT run_date, name AS dataset,
           (SELECT coalesce(sum(row_count), 0)::BIGINT FROM landed WHERE dataset = name AND ingest_date = run_date)
               AS row_count,
           (SELECT max(ingest_date) FROM landed WHERE dataset = name AND ingest_date <= run_date) AS last_landing
    FROM planned
)
SELECT run_date, dataset, row_count,
       CASE WHEN row_count > 0 THEN 'landed' WHEN run_date IN (SELECT ingest_date FROM landed) THEN 'empty'
            ELSE 'missed' END AS status,
       (run_date - last_landing)::INT AS days_stale
FROM counted
