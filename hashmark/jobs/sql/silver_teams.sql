WITH sorted AS (SELECT *, row_number() OVER () AS position FROM (FROM teams ORDER BY ALL NULLS FIRST))
SELECT * EXCLUDE (position) FROM sorted
WHERE team_abbr IS NOT NULL AND ingest_date = (SELECT max(ingest_date) FROM teams)
QUALIFY position = min(position) OVER (PARTITION BY team_abbr)
