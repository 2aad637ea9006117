-- Each scrimmage play once per side whose team and players are known.
-- uses: clean_plays, silver_participation
WITH staffed AS (
    SELECT clean_plays.*, offense_players, defense_players
    FROM clean_plays JOIN silver_participation USING (game_id, play_id) WHERE is_scrimmage_play = 1
), units AS (
    SELECT *, 'off' AS side, posteam_team_id AS team_id, offense_players AS lineup FROM staffed
    UNION ALL SELECT *, 'def', defteam_team_id, defense_players FROM staffed
)
SELECT season, season_type, game_id, epa, side, team_id, string_split(lineup, ';') AS lineup
FROM units WHERE team_id IS NOT NULL AND lineup IS NOT NULL
