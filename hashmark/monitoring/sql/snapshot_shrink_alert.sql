-- uses: snapshot_list
SELECT *, lag(row_count) OVER pulls AS previous_rows, coalesce(10 * row_count < 9 * previous_rows, false) AS is_shrunk,
       lead(row_count) OVER pulls IS NULL AS is_newest
FROM snapshot_list WINDOW pulls AS (PARTITION BY dataset, stat_type, season ORDER BY ingest_date)
