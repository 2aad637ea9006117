-- uses: ranked_plays
WITH copies AS (
    SELECT season AS scope, game_id AS game, trunc(play_id) AS play, key_rank AS place,
           COLUMNS(* EXCLUDE (position, key_rank, quarantine_reason))::VARCHAR AS '\0'
    FROM ranked_plays WHERE quarantine_reason IS DISTINCT FROM 'missing_key'
    QUALIFY count(*) OVER (PARTITION BY game, play) > 1
), cells AS (
    SELECT * REPLACE (if(cell = '-0.0', '0.0', cell) AS cell)
    FROM copies UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (scope, game, play, place))))
), losers AS (
    SELECT loser.scope, game, play, loser.place,
           coalesce(list(name) FILTER (loser.cell IS DISTINCT FROM winner.cell), [NULL]) AS differing
    FROM cells AS loser JOIN cells AS winner USING (game, play, name)
    WHERE winner.place = 1 AND loser.place > 1 GROUP BY ALL
)
SELECT scope AS season, column_name, count(*) AS losing_copies, count(DISTINCT (game, play)) AS keys
FROM (SELECT *, unnest(differing) AS column_name FROM losers) GROUP BY ALL
