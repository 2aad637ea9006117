WITH sorted AS (SELECT *, row_number() OVER () AS place FROM (FROM players ORDER BY ALL NULLS FIRST))
SELECT * EXCLUDE (place), row_number() OVER (PARTITION BY gsis_id ORDER BY place)::INT AS key_rank,
       if(gsis_id IS NULL, 'missing_key', 'duplicate_key') AS quarantine_reason
FROM sorted WHERE ingest_date = (SELECT max(ingest_date) FROM players)
QUALIFY gsis_id IS NULL OR key_rank > 1
