-- uses: dim_game, dim_team
WITH played AS (
    FROM dim_game WHERE is_completed AND game_type = 'REG'
), sides(season, team_id, opponent, scored, allowed) AS (
    SELECT season, home_team_id, away_team_id, home_score, away_score FROM played
    UNION ALL SELECT season, away_team_id, home_team_id, away_score, home_score FROM played
), records AS (
    SELECT season, team_id, team_abbr, team_division, count(*) AS games, count(*) FILTER (scored > allowed) AS wins,
           count(*) FILTER (scored < allowed) AS losses, count(*) FILTER (scored = allowed) AS ties,
           (sum(scored) - sum(allowed))::BIGINT AS point_differential, (wins + ties / 2) / games AS win_pct
    FROM sides JOIN dim_team USING (team_id) GROUP BY season, team_id, team_abbr, team_division
), strength AS (
    SELECT sides.season, sides.team_id, avg(win_pct) AS opponent_win_pct
    FROM sides JOIN records ON records.season = sides.season AND records.team_id = opponent GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY season, team_division ORDER BY win_pct DESC, point_differential DESC, team_id)::INT AS division_rank
FROM records LEFT JOIN strength USING (season, team_id)
