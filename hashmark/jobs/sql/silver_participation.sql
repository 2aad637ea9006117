WITH current AS (
    SELECT * FROM participation
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY season) ORDER BY ALL NULLS FIRST
), sorted AS (
    SELECT * REPLACE (try_cast(trunc(play_id) AS BIGINT) AS play_id), row_number() OVER () AS position FROM current
), listed AS (
    SELECT * EXCLUDE (position),
           list_sort(list_distinct([nullif(trim(id, ' '), '') FOR id IN split(offense_players, ';')])) AS offense,
           list_sort(list_distinct([nullif(trim(id, ' '), '') FOR id IN split(defense_players, ';')])) AS defense
    FROM sorted
    WHERE game_id IS NOT NULL AND play_id IS NOT NULL
    QUALIFY position = min(position) OVER (PARTITION BY game_id, play_id)
)
SELECT * EXCLUDE (offense, defense) REPLACE (
           nullif(array_to_string(offense, ';'), '') AS offense_players,
           nullif(array_to_string(defense, ';'), '') AS defense_players),
       coalesce(len(offense), 0)::INT AS n_offense, coalesce(len(defense), 0)::INT AS n_defense
FROM listed
