-- uses: ranked_plays, ranked_games
WITH whole_tables AS (
    SELECT 'players' AS table_name, ingest_date, gsis_id AS id FROM players
    UNION ALL SELECT 'teams', ingest_date, team_abbr FROM teams
), verdicts AS (
    SELECT 'plays' AS table_name, season, ingest_date, quarantine_reason AS reason FROM ranked_plays
    UNION ALL SELECT 'games', season, ingest_date, quarantine_reason FROM ranked_games
    UNION ALL
    SELECT table_name, NULL, ingest_date,
           CASE WHEN id IS NULL THEN 'missing_key'
                WHEN row_number() OVER (PARTITION BY table_name, ingest_date, id) > 1 THEN 'duplicate_key' END
    FROM whole_tables QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY table_name)
)
SELECT table_name, season, ingest_date, count(*) AS snapshot_rows, count(*) - count(reason) AS clean_rows,
       count(*) FILTER (reason = 'missing_key') AS missing_key,
       count(*) FILTER (reason = 'duplicate_key') AS duplicate_key,
       count(*) FILTER (reason = 'failed_rule') AS failed_rule
FROM verdicts GROUP BY ALL
