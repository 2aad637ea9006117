-- uses: silver_participation
SELECT season, possession_team, offense_players AS lineup,
       sum(count(*)) OVER (PARTITION BY season, possession_team)::BIGINT AS team_plays, count(*) AS plays
FROM silver_participation WHERE possession_team IS NOT NULL AND n_offense = 11
GROUP BY 1, 2, 3 QUALIFY 20 * plays >= team_plays
