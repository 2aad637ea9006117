WITH sorted AS (SELECT *, row_number() OVER () AS place FROM (FROM teams ORDER BY ALL NULLS FIRST))
SELECT * EXCLUDE (place), row_number() OVER (PARTITION BY team_abbr ORDER BY place)::INT AS key_rank,
       if(team_abbr IS NULL, 'missing_key', 'duplicate_key') AS quarantine_reason
FROM sorted WHERE ingest_date = (SELECT max(ingest_date) FROM teams)
QUALIFY team_abbr IS NULL OR key_rank > 1
