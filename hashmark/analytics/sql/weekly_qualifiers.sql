-- uses: agg_player_game, team_game_totals
WITH schedule AS (
    SELECT season, week, team_id, game_id FROM team_game_totals WHERE season_type = 'REG'
), weeks AS (
    SELECT DISTINCT season, week AS through FROM schedule
), pooled AS (
    SELECT *, CASE WHEN position_group = 'QB' THEN 6 WHEN position_group = 'RB' THEN 8
                   WHEN position_group IN ('WR', 'TE') THEN CASE position WHEN 'WR' THEN 5 WHEN 'TE' THEN 3 END
              END AS cutoff
    FROM agg_player_game WHERE season_type = 'REG' AND cutoff IS NOT NULL
), so_far AS (
    SELECT season, through, player_id,
           first(team_id ORDER BY week DESC, game_id DESC, team_id DESC NULLS LAST) AS team_id, cutoff,
           sum(CASE position_group WHEN 'QB' THEN pass_plays WHEN 'RB' THEN carries ELSE targets END)::BIGINT AS volume
    FROM pooled JOIN weeks USING (season) WHERE week <= through GROUP BY season, through, player_id, cutoff
), played AS (
    SELECT season, through, team_id, count(DISTINCT game_id) AS games
    FROM schedule JOIN weeks USING (season) WHERE week <= through GROUP BY ALL
)
SELECT season, through AS week, player_id, team_id, cutoff, volume, coalesce(games, 0) AS team_games,
       coalesce(volume >= cutoff * games, false) AS qualifies
FROM so_far LEFT JOIN played USING (season, through, team_id)
