-- The snapshots of known stat types, with their bronze table, their coverage and their folder up to the date.
-- uses: snapshot_list, feed_branches
SELECT snapshot.*, table_name,
       season IS NULL OR season BETWEEN first_season AND last_season AS is_covered,
       ingest_date = max(ingest_date) OVER (PARTITION BY table_name, season) AS is_newest,
       concat_ws('/', 'raw', snapshot.dataset, 'stat_type=' || snapshot.stat_type, 'season=' || season, 'ingest_date=')
           AS folder_stem
FROM snapshot_list AS snapshot JOIN feed_branches AS branch
  ON snapshot.dataset = branch.dataset AND snapshot.stat_type IS NOT DISTINCT FROM branch.stat_type
