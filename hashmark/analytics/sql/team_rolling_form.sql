-- uses: team_game_totals
SELECT season, team_id, week, game_id, row_number() OVER so_far::INT AS game_number,
       sum(off_epa) OVER recent / sum(off_plays) OVER recent AS recent_off_epa_per_play,
       sum(def_epa) OVER recent / sum(def_plays) OVER recent AS recent_def_epa_per_play,
       sum(off_epa) OVER so_far / sum(off_plays) OVER so_far AS season_off_epa_per_play,
       sum(def_epa) OVER so_far / sum(def_plays) OVER so_far AS season_def_epa_per_play,
       sum(ifnull(wins, 0)) OVER so_far::BIGINT AS wins_so_far
FROM team_game_totals WHERE season_type = 'REG' AND team_id IS NOT NULL
WINDOW so_far AS (PARTITION BY season, team_id ORDER BY week, game_id),
       recent AS (PARTITION BY season, team_id ORDER BY week, game_id ROWS 3 PRECEDING)
