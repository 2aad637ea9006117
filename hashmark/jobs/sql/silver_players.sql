-- uses: player_snapshots
SELECT * FROM player_snapshots WHERE ingest_date = (SELECT max(ingest_date) FROM players)
