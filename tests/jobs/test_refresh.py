from hashmark.analytics.lineups import snap_counts
from hashmark.jobs.gold import refresh_gold, summarize_gold
from hashmark.jobs.quality import get_warning_log_table
from hashmark.jobs.refresh import refresh_warehouse, get_run_log_table
from hashmark.plans.model import open_model
from hashmark.plans.silver import CORE_TABLES, PARTICIPATION
from hashmark.sources.feeds import FEEDS, PBP
from tests.support.compare import rows_of, collect_values
from tests.support.disturb import stopped_after_writing
from tests.support.league import (
    GAME_DEFAULTS,
    DAY_2,
    DEFAULT_ROWS,
    carry,
    create_feed_df,
    write_archive,
)


def test_deleted_play_is_kept_in_bronze_and_removed_from_gold_after_interrupted_run(
    spark, raw, warehouse
):
    def read_plays(layer, name):
        return rows_of(warehouse.table(layer, name).read(), "play_id", "yards_gained")

    for name, rows in (
        DEFAULT_ROWS | {"pbp": [carry(1, 3), carry(2, 5, down=7)]}
    ).items():
        raw.write(FEEDS[name], create_feed_df(spark, name, rows))
    first_run = refresh_warehouse(raw, warehouse)

    raw.write(PBP, create_feed_df(spark, "pbp", [carry(1, 4, ingest_date=DAY_2)]))
    with stopped_after_writing("silver/plays"):
        refresh_warehouse(raw, warehouse)
    assert read_plays("gold", "fact_play") == [(1, 3), (2, 5)]

    last_run = refresh_warehouse(raw, warehouse)
    assert read_plays("bronze", "pbp") == [(1, 3), (1, 4), (2, 5)]
    assert read_plays("silver", "plays") == read_plays("gold", "fact_play") == [(1, 4)]
    assert rows_of(spark.table("agg_rb_season"), "player_id", "rushing_yards") == [
        ("R", 4)
    ]

    run_log_df = get_run_log_table(warehouse).read()
    assert run_log_df.count() == 2 * 31
    assert rows_of(
        run_log_df.filter("table_name = 'plays'"), "run_number", "row_count"
    ) == [(first_run, 2), (last_run, 1)]
    violations_df = (
        get_warning_log_table(warehouse, "plays")
        .read()
        .filter("rule_name = 'down_in_range'")
    )
    assert rows_of(violations_df, "run_number", "violations") == [
        (first_run, 1),
        (last_run, 0),
    ]


def test_season_filter_removes_other_seasons_from_existing_tables(
    spark, warehouse, tmp_path
):
    model = open_model(
        spark,
        write_archive(tmp_path, pbp=[carry(1), carry(1, season=2023, game_id="G0")]),
    )
    refresh_gold(refresh_gold(model, warehouse), warehouse, seasons=[2023])
    assert set(collect_values(summarize_gold(warehouse), "season")) == {None, 2023}
    assert spark.table("dim_player").count() == 3


def test_default_refresh_updates_all_existing_silver_tables(spark, raw, warehouse):
    lineup = {**GAME_DEFAULTS, "play_id": 1, "offense_players": "Q"}
    for name, rows in (
        DEFAULT_ROWS | {"pbp": [carry(1)], "participation": [lineup]}
    ).items():
        raw.write(FEEDS[name], create_feed_df(spark, name, rows))
    refresh_warehouse(raw, warehouse, silver_tables=[*CORE_TABLES, PARTICIPATION])

    corrected = {**lineup, "offense_players": "R", "ingest_date": DAY_2}
    raw.write(
        FEEDS["participation"], create_feed_df(spark, "participation", [corrected])
    )
    refresh_warehouse(raw, warehouse)
    assert collect_values(
        warehouse.table("silver", "participation").read(), "offense_players"
    ) == ["R"]
    assert collect_values(snap_counts(spark, warehouse.root), "player_id") == ["R"]
    assert all(
        "/silver/" in path
        for path in open_model(spark, warehouse.root).participation.inputFiles()
    )
