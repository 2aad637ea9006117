-- uses: clean_plays
SELECT game_id, play_id, yardline_100::DOUBLE AS x, epa AS y, yards_gained AS volume,
       avg(yardline_100) OVER () AS mean_x, avg(epa) OVER () AS mean_y,
       if(y >= mean_y - 1e-9, 'top_', 'bottom_') || if(x <= mean_x + 1e-9, 'right', 'left') AS quadrant,
       row_number() OVER (ORDER BY yards_gained NULLS LAST, game_id, play_id) AS draw_order
FROM clean_plays WHERE yardline_100 IS NOT NULL AND isfinite(epa)
