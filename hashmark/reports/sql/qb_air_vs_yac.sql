-- uses: player_points
SELECT season, player_id, player_name, team_abbr, team_logo_espn, pass_plays,
       x AS air_epa_per_completion, y AS yac_epa_per_completion, mean_x, mean_y,
       ['Little from either', 'Leans on the throw', 'Leans on yards after catch',
        'Strong throws and strong YAC'][corner] AS quadrant,
       draw_order
FROM player_points WHERE report = 'qb_air_vs_yac'
