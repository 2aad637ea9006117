-- One row per snapshot of every feed.
WITH all_rows(dataset, stat_type, season, ingest_date) AS (
    SELECT 'nextgen_stats', stat_type, season, ingest_date FROM nextgen_stats
    UNION ALL SELECT 'pfr_advstats', stat_type, season, ingest_date FROM pfr_advstats
    UNION ALL SELECT 'pbp', NULL, season, ingest_date FROM pbp
    UNION ALL SELECT 'schedules', NULL, season, ingest_date FROM schedules
    UNION ALL SELECT 'participation', NULL, season, ingest_date FROM participation
    UNION ALL SELECT 'players', NULL, NULL, ingest_date FROM players
    UNION ALL SELECT 'teams', NULL, NULL, ingest_date FROM teams
)
SELECT *, count(*) AS row_count FROM all_rows GROUP BY ALL
