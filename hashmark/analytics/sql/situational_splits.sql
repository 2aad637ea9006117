-- uses: clean_plays
WITH situated AS (
    SELECT *, CASE WHEN ydstogo > 7 THEN 'long' WHEN ydstogo > 3 THEN 'medium' ELSE 'short' END AS needed,
           CASE WHEN yardline_100 > 49 THEN 'own_half' WHEN yardline_100 > 20 THEN 'opponent_half' ELSE 'red_zone' END
               AS place
    FROM clean_plays
    WHERE is_scrimmage_play = 1 AND posteam_team_id IS NOT NULL
      AND down IN (1, 2, 3, 4) AND ydstogo > 0 AND yardline_100 BETWEEN 1 AND 99
)
SELECT season, posteam_team_id AS team_id, coalesce(down::VARCHAR, 'all') AS down_label,
       coalesce(needed, 'all') AS distance, coalesce(place, 'all') AS field_zone, count(*) AS plays,
       sum(pass) / plays AS pass_rate, sum(epa) / plays AS epa_per_play, sum(success) / plays AS success_rate,
       sum(is_explosive) / plays AS explosive_rate
FROM situated GROUP BY season, posteam_team_id, CUBE (down, needed, place)
