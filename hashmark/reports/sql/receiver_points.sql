-- The points of the two receiver reports.
-- uses: player_points
SELECT season, player_id, player_name, position, team_abbr, team_logo_espn, targets, target_share,
       receiving_epa_per_target, mean_x, mean_y,
       ['Small role, inefficient', 'Big role, inefficient', 'Efficient in a small role',
        'Big role, efficient'][corner] AS quadrant,
       draw_order
FROM player_points WHERE report IN ('wr_role_efficiency', 'te_role_efficiency')
