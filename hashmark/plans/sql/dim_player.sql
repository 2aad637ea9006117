-- uses: silver_players
SELECT * EXCLUDE (pfr_id, ingest_date)
         RENAME (gsis_id AS player_id, display_name AS player_name, latest_team AS latest_team_abbr,
                 headshot AS headshot_url)
FROM silver_players
