-- uses: clean_plays, dim_game, dim_player, silver_teams
WITH orphans(check_name, orphan_value, season) AS (
    SELECT 'game_id', game_id, season FROM clean_plays ANTI JOIN dim_game USING (game_id)
    UNION ALL
    SELECT role, id, season
    FROM (UNPIVOT clean_plays ON passer_player_id, rusher_player_id, receiver_player_id INTO NAME role VALUE id)
    ANTI JOIN dim_player ON id = player_id
    UNION ALL
    SELECT role, abbr, season FROM (UNPIVOT clean_plays ON posteam, defteam INTO NAME role VALUE abbr)
    ANTI JOIN silver_teams ON abbr = team_abbr
    UNION ALL
    SELECT role, abbr, season FROM (UNPIVOT dim_game ON home_team_abbr, away_team_abbr INTO NAME role VALUE abbr)
    ANTI JOIN silver_teams ON abbr = team_abbr
)
SELECT check_name, orphan_value, count(*) AS row_count, min(season) AS first_season, max(season) AS last_season
FROM orphans GROUP BY ALL
