-- uses: team_points
SELECT * EXCLUDE (report, corner),
       ['Inconsistent on both sides', 'Consistent offense only', 'Consistent defense only',
        'Consistent on both sides'][corner] AS quadrant
FROM team_points WHERE report = 'team_success_rate'
