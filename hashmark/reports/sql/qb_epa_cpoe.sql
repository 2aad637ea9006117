-- uses: player_points
SELECT season, player_id, player_name, team_abbr, team_logo_espn, pass_plays, cpoe, passing_epa_per_play,
       mean_x, mean_y,
       ['Inefficient and inaccurate', 'Accurate, but inefficient', 'Efficient, but inaccurate',
        'Efficient and accurate'][corner] AS quadrant,
       draw_order
FROM player_points WHERE report = 'qb_epa_cpoe'
