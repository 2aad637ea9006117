-- uses: silver_players, agg_player_season
WITH current AS (
    SELECT * FROM pfr_advstats
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY stat_type, season) ORDER BY ALL NULLS FIRST
), winners AS (
    SELECT * FROM (SELECT *, row_number() OVER () AS place FROM current)
    WHERE game_id IS NOT NULL AND pfr_player_id IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY stat_type, game_id, pfr_player_id)
), bridge AS (
    SELECT pfr_id AS pfr_player_id, gsis_id AS player_id FROM silver_players
    QUALIFY count(*) OVER (PARTITION BY pfr_id) = 1
), totals AS (
    SELECT season, pfr_player_id, player_id, count(DISTINCT game_id) AS games,
           sum(COLUMNS('^(passing|times|rushing|receiving|def)_.*$')) AS '\0'
    FROM winners LEFT JOIN bridge USING (pfr_player_id) WHERE week BETWEEN 1 AND 23 GROUP BY ALL
), volume AS (
    SELECT season, player_id, nullif(sum(COLUMNS(['pass_plays', 'carries', 'targets'])), 0) AS '\0'
    FROM agg_player_season GROUP BY ALL
)
SELECT totals.*, times_pressured / pass_plays AS pressure_rate,
       rushing_yards_after_contact / carries AS yards_after_contact_per_carry, receiving_drop / targets AS drop_rate
FROM totals LEFT JOIN volume USING (season, player_id)
