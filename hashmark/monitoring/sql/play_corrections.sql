WITH calendar AS (
    SELECT season, ingest_date, lag(ingest_date) OVER (PARTITION BY season ORDER BY ingest_date) AS previous_date
    FROM (SELECT DISTINCT season, ingest_date FROM pbp) QUALIFY previous_date IS NOT NULL
), winners AS (
    SELECT season, ingest_date AS pulled, game_id, play_id,
           COLUMNS(* EXCLUDE (season, ingest_date, game_id, play_id, position))::VARCHAR AS '\0'
    FROM (SELECT *, row_number() OVER () AS position FROM (FROM pbp ORDER BY ALL NULLS FIRST))
    WHERE game_id IS NOT NULL AND play_id IS NOT NULL AND season IN (SELECT season FROM calendar)
    QUALIFY position = min(position) OVER (PARTITION BY season, ingest_date, game_id, play_id)
), cells AS (
    SELECT * REPLACE (if(cell = '-0.0', '0.0', cell) AS cell)
    FROM winners UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (season, pulled, game_id, play_id))))
), later AS (
    FROM cells JOIN calendar USING (season) WHERE pulled = ingest_date
), earlier AS (
    FROM cells JOIN calendar USING (season) WHERE pulled = previous_date
), differences AS (
    SELECT season, ingest_date, game_id, play_id, previous_date, name,
           CASE WHEN earlier.pulled IS NULL THEN 'added' WHEN later.pulled IS NULL THEN 'removed' ELSE 'changed' END
               AS change
    FROM later FULL JOIN earlier USING (season, ingest_date, previous_date, game_id, play_id, name)
    WHERE change <> 'changed' OR later.cell IS DISTINCT FROM earlier.cell
)
SELECT * EXCLUDE (name), string_agg(name, ',' ORDER BY name) FILTER (change = 'changed') AS changed_columns
FROM differences GROUP BY ALL
