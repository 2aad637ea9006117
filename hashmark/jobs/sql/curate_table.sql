-- uses: silver_teams
WITH current AS (
    SELECT * REPLACE (nullif(player_gsis_id, '') AS player_gsis_id, nullif(team_abbr, '') AS team_abbr)
    FROM nextgen_stats
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY stat_type, season) ORDER BY ALL NULLS FIRST
), judged AS (
    SELECT * EXCLUDE (position),
           row_number() OVER (PARTITION BY stat_type, season, week, player_gsis_id ORDER BY position)::INT AS key_rank,
           CASE WHEN week IS NULL OR player_gsis_id IS NULL THEN 'missing_key'
                WHEN key_rank > 1 THEN 'duplicate_key'
                WHEN season BETWEEN 1999 AND 2100 AND week BETWEEN 1 AND 23 THEN 'clean'
                ELSE 'failed_rule' END AS verdict
    FROM (SELECT *, row_number() OVER () AS position FROM current)
)
SELECT judged.* EXCLUDE (key_rank, verdict), if(verdict = 'clean', team_id, NULL) AS team_id, key_rank, verdict
FROM judged LEFT JOIN silver_teams USING (team_abbr)
