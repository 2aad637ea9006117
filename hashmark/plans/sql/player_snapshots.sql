-- The least row of each player in every snapshot.
WITH sorted AS (SELECT *, row_number() OVER () AS place FROM (FROM players ORDER BY ALL NULLS FIRST))
SELECT * EXCLUDE (place) FROM sorted
WHERE gsis_id IS NOT NULL
QUALIFY place = min(place) OVER (PARTITION BY gsis_id, ingest_date)
