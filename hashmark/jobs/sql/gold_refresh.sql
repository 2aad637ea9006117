-- uses: dim_team, dim_player, dim_game, clean_plays, agg_player_game, agg_player_season
-- uses: agg_qb_season, agg_rb_season, agg_wr_te_season, agg_team_game, agg_team_season
WITH stored(table_name, season, epa) AS (
    SELECT 'fact_play', season, epa FROM clean_plays
    UNION ALL SELECT 'dim_team', NULL, NULL FROM dim_team
    UNION ALL SELECT 'dim_player', NULL, NULL FROM dim_player
    UNION ALL SELECT 'dim_game', season, NULL FROM dim_game
    UNION ALL SELECT 'agg_player_game', season, total_epa FROM agg_player_game
    UNION ALL SELECT 'agg_player_season', season, total_epa FROM agg_player_season
    UNION ALL SELECT 'agg_qb_season', season, total_epa FROM agg_qb_season
    UNION ALL SELECT 'agg_rb_season', season, total_epa FROM agg_rb_season
    UNION ALL SELECT 'agg_wr_te_season', season, total_epa FROM agg_wr_te_season
    UNION ALL SELECT 'agg_team_game', season, off_epa FROM agg_team_game
    UNION ALL SELECT 'agg_team_season', season, off_epa FROM agg_team_season
)
SELECT table_name, season, count(*) AS row_count, sum(epa) AS epa_total FROM stored GROUP BY ALL
