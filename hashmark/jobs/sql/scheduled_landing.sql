-- uses: history_backfill
SELECT * FROM history_backfill WHERE season IS NULL OR season = 2026
