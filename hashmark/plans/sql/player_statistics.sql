-- Player totals, rates and labels at the grains game, season and career.
-- uses: player_game_totals, dim_player, dim_team
WITH totals AS (
    SELECT CASE WHEN grouping(game_id) = 0 THEN 'game' WHEN grouping(season) = 0 THEN 'season' ELSE 'career' END
               AS grain,
           season, season_type, week, game_id, player_id, count(DISTINCT game_id) AS games,
           first(team_id ORDER BY week DESC, game_id DESC, team_id DESC NULLS LAST) AS latest_team_id, opponent_team_id,
           min(season) AS first_season, max(season) AS last_season,
           count(DISTINCT season) AS seasons, count(DISTINCT team_id) AS franchises,
           sum(COLUMNS('_epa$|cpoe_total')) AS '\0',
           sum(COLUMNS('^.*(s|_lost|_catch)$'))::BIGINT AS '\0'
    FROM player_game_totals
    GROUP BY player_id, season_type, ROLLUP (season, (week, game_id, team_id, opponent_team_id))
)
SELECT totals.* RENAME (latest_team_id AS team_id),
       completions / nullif(attempts, 0) AS completion_pct, passing_yards / nullif(attempts, 0) AS yards_per_attempt,
       passing_epa / nullif(pass_plays, 0) AS passing_epa_per_play,
       passing_successes / nullif(pass_plays, 0) AS passing_success_rate, cpoe_total / nullif(cpoe_plays, 0) AS cpoe,
       rushing_yards / nullif(carries, 0) AS yards_per_carry, rushing_epa / nullif(carries, 0) AS rushing_epa_per_carry,
       rushing_successes / nullif(carries, 0) AS rushing_success_rate, receptions / nullif(targets, 0) AS catch_rate,
       receiving_yards / nullif(targets, 0) AS yards_per_target,
       receiving_yards / nullif(receptions, 0) AS yards_per_reception,
       receiving_epa / nullif(targets, 0) AS receiving_epa_per_target,
       receiving_air_yards / nullif(targets, 0) AS average_depth_of_target,
       targets / nullif(team_targets, 0) AS target_share,
       receiving_air_yards / nullif(team_air_yards, 0) AS air_yards_share,
       rushing_yards + receiving_yards AS scrimmage_yards, passing_tds + rushing_tds + receiving_tds AS total_tds,
       passing_epa + rushing_epa + receiving_epa AS total_epa,
       player_name, position, position_group, headshot_url, team_abbr
FROM totals LEFT JOIN dim_player USING (player_id) LEFT JOIN dim_team ON dim_team.team_id = latest_team_id
