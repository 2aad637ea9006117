-- uses: team_statistics, dim_team
SELECT * EXCLUDE (grain, games, off_yards, def_yards)
         REPLACE (points_for::INT AS points_for, points_against::INT AS points_against, wins::INT AS wins,
                  losses::INT AS losses, ties::INT AS ties, point_differential::INT AS point_differential),
       (SELECT opponent.team_abbr FROM dim_team AS opponent WHERE opponent.team_id = opponent_team_id)
           AS opponent_team_abbr
FROM team_statistics WHERE grain = 'game'
