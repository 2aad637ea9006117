-- The points of the four team reports. A direction of -1 marks an axis on which lower is better.
-- uses: agg_team_season
WITH seasons AS (
    SELECT season, team_id, team_abbr, team_logo_espn, games,
           off_epa_per_play, def_epa_per_play, off_success_rate, def_success_rate
    FROM agg_team_season WHERE season_type = 'REG'
), candidates AS (
    SELECT *, 'team_epa' AS report, off_epa_per_play AS x, def_epa_per_play AS y, [1, -1] AS direction FROM seasons
    UNION ALL SELECT *, 'team_success_rate', off_success_rate, def_success_rate, [1, -1] FROM seasons
    UNION ALL SELECT *, 'offense_epa_vs_success', off_epa_per_play, off_success_rate, [1, 1] FROM seasons
    UNION ALL SELECT *, 'defense_epa_vs_success', def_epa_per_play, def_success_rate, [-1, -1] FROM seasons
)
SELECT * EXCLUDE (x, y, direction), avg(x) OVER chart AS mean_x, avg(y) OVER chart AS mean_y,
       1 + (direction[1] * (x - mean_x) >= -1e-9)::INT + 2 * (direction[2] * (y - mean_y) >= -1e-9)::INT AS corner
FROM candidates WHERE isfinite(x) AND isfinite(y)
WINDOW chart AS (PARTITION BY report, season)
