-- Team totals, rates and labels at the grains game and season.
-- uses: team_game_totals, dim_team
WITH totals AS (
    SELECT 'game' AS grain, * FROM team_game_totals
    UNION ALL BY NAME
    SELECT 'season' AS grain, season, season_type, team_id, count(DISTINCT game_id) AS games,
           sum(COLUMNS('^.*_epa$')) AS '\0', sum(COLUMNS('^(.*s|points_.*)$'))::BIGINT AS '\0'
    FROM team_game_totals GROUP BY ALL
)
SELECT totals.* EXCLUDE (
           off_successes, off_pass_epa, off_rush_epa, off_pass_successes, off_rush_successes, off_explosives,
           def_successes, def_pass_epa, def_rush_epa, def_pass_successes, def_rush_successes, def_explosives,
           off_third_down_conversions, def_third_down_conversions),
       off_epa / off_plays AS off_epa_per_play, off_successes / off_plays AS off_success_rate,
       off_pass_epa / nullif(off_dropbacks, 0) AS off_pass_epa_per_play,
       off_rush_epa / nullif(off_rushes, 0) AS off_rush_epa_per_play,
       off_yards / off_plays AS off_yards_per_play, off_dropbacks / off_plays AS off_pass_rate,
       off_explosives / off_plays AS off_explosive_rate,
       off_third_down_conversions / nullif(off_third_downs, 0) AS off_third_down_rate,
       def_epa / def_plays AS def_epa_per_play, def_successes / def_plays AS def_success_rate,
       def_pass_epa / nullif(def_dropbacks, 0) AS def_pass_epa_per_play,
       def_rush_epa / nullif(def_rushes, 0) AS def_rush_epa_per_play,
       def_yards / def_plays AS def_yards_per_play, def_explosives / def_plays AS def_explosive_rate,
       def_third_down_conversions / nullif(def_third_downs, 0) AS def_third_down_rate,
       points_for - points_against AS point_differential, def_takeaways - off_turnovers AS turnover_margin,
       team_abbr, team_name, team_conf, team_division, team_color, team_logo_espn
FROM totals LEFT JOIN dim_team USING (team_id)
