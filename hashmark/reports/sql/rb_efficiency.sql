-- uses: player_points
SELECT season, player_id, player_name, team_abbr, team_logo_espn, carries, rushing_epa_per_carry,
       rushing_success_rate, mean_x, mean_y,
       ['Inefficient and inconsistent', 'Efficient, but inconsistent', 'Consistent, but inefficient',
        'Efficient and consistent'][corner] AS quadrant,
       draw_order
FROM player_points WHERE report = 'rb_efficiency'
