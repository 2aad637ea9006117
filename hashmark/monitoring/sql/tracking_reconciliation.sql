-- uses: passing_by_game, rushing_by_game, receiving_by_game, curate_table
WITH theirs AS (
    SELECT stat_type, season, week, player_gsis_id AS player_id, tracked_plays::BIGINT AS tracked_plays
    FROM curate_table WHERE verdict = 'clean' AND tracked_plays IS NOT NULL
), volumes(stat_type, season, week, player_id, volume) AS (
    SELECT 'passing', season, week, player_id, pass_plays FROM passing_by_game
    UNION ALL SELECT 'rushing', season, week, player_id, carries FROM rushing_by_game
    UNION ALL SELECT 'receiving', season, week, player_id, targets FROM receiving_by_game
), ours AS (
    SELECT stat_type, season, week, player_id, sum(volume)::BIGINT AS play_count
    FROM volumes SEMI JOIN theirs USING (stat_type, season) GROUP BY ALL
)
SELECT *, play_count - tracked_plays AS difference,
       CASE WHEN difference = 0 THEN 'match' WHEN difference <> 0 THEN 'mismatch'
            WHEN play_count IS NULL THEN 'only_tracking' ELSE 'only_plays' END AS status
FROM ours FULL JOIN theirs USING (stat_type, season, week, player_id)
