-- uses: agg_player_season
SELECT season, season_type, player_id, player_name, position_group, team_id, team_abbr, games, pass_plays, carries,
       targets, scrimmage_yards, total_tds, total_epa, target_share,
       season IN (SELECT season FROM pbp WHERE ingest_date > DATE '2026-09-29') AS has_new_snapshot
FROM agg_player_season
