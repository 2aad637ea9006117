-- uses: team_points
SELECT * EXCLUDE (report, corner),
       ['Inefficient and inconsistent', 'Efficient, but inconsistent', 'Consistent, but inefficient',
        'Efficient and consistent'][corner] AS quadrant
FROM team_points WHERE report = 'defense_epa_vs_success'
