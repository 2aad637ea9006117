-- The points of the five player reports.
-- uses: player_statistics, agg_team_season, clean_plays
WITH seasons AS (
    SELECT player.*, team.games AS team_games, team.team_logo_espn
    FROM player_statistics AS player JOIN agg_team_season AS team USING (season, season_type, team_id)
    WHERE grain = 'season' AND season_type = 'REG'
), catches AS (
    SELECT season, passer_player_id AS player_id,
           sum(comp_air_epa) / count(*) AS air, sum(comp_yac_epa) / count(*) AS yac
    FROM clean_plays
    WHERE season_type = 'REG' AND play_type = 'pass' AND is_scrimmage_play = 1 AND complete_pass = 1 GROUP BY ALL
), candidates AS (
    SELECT 'qb_epa_cpoe' AS report, pass_plays AS volume, cpoe AS x, passing_epa_per_play AS y, *
    FROM seasons WHERE position_group = 'QB' AND pass_plays >= 6 * team_games
    UNION ALL SELECT 'qb_air_vs_yac', pass_plays, air, yac, seasons.*
    FROM seasons JOIN catches USING (season, player_id) WHERE position_group = 'QB' AND pass_plays >= 6 * team_games
    UNION ALL SELECT 'rb_efficiency', carries, rushing_epa_per_carry, rushing_success_rate, *
    FROM seasons WHERE position_group = 'RB' AND carries >= 8 * team_games
    UNION ALL SELECT 'wr_role_efficiency', targets, target_share, receiving_epa_per_target, *
    FROM seasons WHERE position_group IN ('WR', 'TE') AND position = 'WR' AND targets >= 5 * team_games
    UNION ALL SELECT 'te_role_efficiency', targets, target_share, receiving_epa_per_target, *
    FROM seasons WHERE position_group IN ('WR', 'TE') AND position = 'TE' AND targets >= 3 * team_games
)
SELECT *, avg(x) OVER chart AS mean_x, avg(y) OVER chart AS mean_y,
       1 + (x >= mean_x - 1e-9)::INT + 2 * (y >= mean_y - 1e-9)::INT AS corner,
       row_number() OVER (chart ORDER BY volume, player_id)::INT AS draw_order
FROM candidates WHERE isfinite(x) AND isfinite(y)
WINDOW chart AS (PARTITION BY report, season)
