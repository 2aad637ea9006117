-- uses: team_points
SELECT * EXCLUDE (report, corner),
       ['Inefficient on both sides', 'Efficient offense only', 'Efficient defense only',
        'Efficient on both sides'][corner] AS quadrant
FROM team_points WHERE report = 'team_epa'
