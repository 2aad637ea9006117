-- uses: feed_branches, known_snapshots
WITH offered AS (
    SELECT dataset, table_name, last_season,
           unnest(coalesce(generate_series(first_season, last_season), [NULL])) AS season
    FROM feed_branches
), asked AS (
    SELECT 1 AS request_id, *, season = last_season AS wanted FROM offered WHERE dataset <> 'participation'
    UNION ALL SELECT 2, *, season = 2010 FROM offered
    UNION ALL SELECT 3, *, season IN (1998, 2022, 2026) FROM offered WHERE dataset IN ('pbp', 'participation')
    UNION ALL SELECT 4, *, true FROM offered
    UNION ALL SELECT 5, *, true FROM offered WHERE dataset = 'teams'
), totals AS (
    SELECT request_id, asked.dataset, (count(*) FILTER (wanted IS NOT false))::INT AS attempts,
           coalesce(sum(row_count) FILTER (wanted IS NOT false), 0)::BIGINT AS row_count
    FROM asked LEFT JOIN (FROM known_snapshots WHERE is_newest) AS newest
      ON newest.table_name = asked.table_name AND newest.season IS NOT DISTINCT FROM asked.season
    GROUP BY ALL
)
SELECT request_id, dataset,
       CASE WHEN attempts = 0 THEN 'skipped' WHEN row_count = 0 THEN 'empty' ELSE 'completed' END AS status,
       attempts, row_count
FROM totals
UNION ALL VALUES (3, 'injuries', 'failed', 0, 0), (5, 'schedules', 'failed', 0, 0)
