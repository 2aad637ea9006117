-- uses: clean_plays, silver_participation
SELECT play.season, posteam_team_id AS team_id, ifnull(offense_personnel, 'unknown') AS offense_personnel,
       count(*) AS plays, count(*) / sum(count(*)) OVER (PARTITION BY play.season, posteam_team_id) AS usage_rate,
       sum(pass) / plays AS pass_rate, sum(epa) / plays AS epa_per_play, sum(success) / plays AS success_rate,
       avg(defenders_in_box) AS mean_box,
       count(*) FILTER (was_pressure) / nullif(count(was_pressure), 0) AS pressure_rate
FROM clean_plays AS play JOIN silver_participation USING (game_id, play_id)
WHERE is_scrimmage_play = 1 AND posteam_team_id IS NOT NULL GROUP BY 1, 2, 3
