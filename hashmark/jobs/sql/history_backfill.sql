-- uses: known_snapshots
SELECT folder_stem || '2026-10-19' AS folder, dataset, stat_type, season, DATE '2026-10-19' AS ingest_date, row_count
FROM known_snapshots WHERE is_covered AND is_newest
