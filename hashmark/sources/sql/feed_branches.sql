-- Each feed and stat type with its bronze table and the seasons that it covers in 2026.
FROM (VALUES
    ('pbp', NULL, 'pbp', 1999, 2026),
    ('schedules', NULL, 'schedules', 1999, 2026),
    ('players', NULL, 'players', NULL, NULL),
    ('teams', NULL, 'teams', NULL, NULL),
    ('participation', NULL, 'participation', 2016, 2025),
    ('nextgen_stats', 'passing', 'nextgen_passing', 2016, 2026),
    ('nextgen_stats', 'receiving', 'nextgen_receiving', 2016, 2026),
    ('nextgen_stats', 'rushing', 'nextgen_rushing', 2016, 2026),
    ('pfr_advstats', 'pass', 'pfr_pass', 2018, 2026),
    ('pfr_advstats', 'rush', 'pfr_rush', 2018, 2026),
    ('pfr_advstats', 'rec', 'pfr_rec', 2018, 2026),
    ('pfr_advstats', 'def', 'pfr_def', 2018, 2026)
) AS branches(dataset, stat_type, table_name, first_season, last_season)
