-- uses: ranked_games
SELECT * FROM ranked_games WHERE quarantine_reason IS NOT NULL
