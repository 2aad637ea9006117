-- uses: qb_epa_cpoe, qb_air_vs_yac, rb_efficiency, receiver_points, latest_completed_week
-- uses: team_epa, team_success_rate, offense_epa_vs_success, defense_epa_vs_success
WITH stacked AS (
    SELECT 'qb_epa_cpoe' AS report, cpoe AS x, passing_epa_per_play AS y, * FROM qb_epa_cpoe
    UNION ALL BY NAME
    SELECT 'qb_air_vs_yac' AS report, air_epa_per_completion AS x, yac_epa_per_completion AS y, * FROM qb_air_vs_yac
    UNION ALL BY NAME
    SELECT 'rb_efficiency' AS report, rushing_epa_per_carry AS x, rushing_success_rate AS y, * FROM rb_efficiency
    UNION ALL BY NAME
    SELECT lower(position) || '_role_efficiency' AS report, target_share AS x, receiving_epa_per_target AS y, *
    FROM receiver_points
    UNION ALL BY NAME
    SELECT 'team_epa' AS report, off_epa_per_play AS x, def_epa_per_play AS y, * FROM team_epa
    UNION ALL BY NAME
    SELECT 'team_success_rate' AS report, off_success_rate AS x, def_success_rate AS y, * FROM team_success_rate
    UNION ALL BY NAME
    SELECT 'offense_epa_vs_success' AS report, off_epa_per_play AS x, off_success_rate AS y, *
    FROM offense_epa_vs_success
    UNION ALL BY NAME
    SELECT 'defense_epa_vs_success' AS report, def_epa_per_play AS x, def_success_rate AS y, *
    FROM defense_epa_vs_success
)
SELECT report, coalesce(player_id, team_id) AS entity_id, if(player_id IS NULL, team_abbr, player_name) AS label,
       team_abbr, x, y, mean_x, mean_y, quadrant, week AS through_week
FROM stacked LEFT JOIN latest_completed_week USING (season) WHERE season = 2026
