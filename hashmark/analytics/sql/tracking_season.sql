-- uses: curate_table
SELECT stat_type, season, season_type, player_gsis_id AS player_id, last(team_id ORDER BY week) AS team_id,
       count(*) AS weeks, sum(tracked_plays)::BIGINT AS tracked_plays,
       weighted_avg(COLUMNS('^(avg_.*|aggressiveness|efficiency)$'), tracked_plays) AS '\0'
FROM curate_table WHERE verdict = 'clean' AND tracked_plays > 0 GROUP BY ALL
