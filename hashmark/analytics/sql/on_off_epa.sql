-- uses: staffed_units
WITH valued AS (
    SELECT *, count(*) OVER unit AS unit_plays, sum(epa) OVER unit AS unit_epa
    FROM staffed_units WHERE isfinite(epa) WINDOW unit AS (PARTITION BY season, team_id, side)
)
SELECT season, team_id, side, player_id, count(*) AS plays_with, max(unit_plays) - plays_with AS plays_without,
       avg(epa) AS epa_with, (max(unit_epa) - sum(epa)) / nullif(plays_without, 0) AS epa_without,
       epa_with - epa_without AS epa_difference
FROM (SELECT *, unnest(lineup) AS player_id FROM valued) GROUP BY season, team_id, side, player_id
