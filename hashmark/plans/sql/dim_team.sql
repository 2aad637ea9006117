-- uses: silver_teams, clean_plays
SELECT * EXCLUDE (ingest_date) FROM silver_teams
QUALIFY row_number() OVER (
    PARTITION BY team_id ORDER BY EXISTS (FROM clean_plays WHERE posteam = team_abbr) DESC, team_abbr) = 1
