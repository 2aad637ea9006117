import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import parquet

from hashmark.runtime import literal_table
from hashmark.sources.feeds import FEEDS, PBP, TEAMS, open_archive
from hashmark.sources.raw import RawStore
from hashmark.streaming.bronze import ingest, inventory, rebuild, warning_log
from hashmark.streaming.quality import maintain_quality_metrics
from tests.support.compare import assert_same_rows, rows_of, collect_values
from tests.support.disturb import stopped_after_writing, stopped_inside_note
from tests.support.league import (
    DATA_DIR,
    DAY_1,
    DAY_2,
    DAY_3,
    DEFAULT_ROWS,
    carry,
    create_feed_df,
)


def write_raw_plays(raw, ingest_date, name="part", **columns):
    """Write a Parquet file of plays to the raw layer, simulating a non-Spark producer."""
    path = (
        Path(raw.path(PBP))
        / "season=2024"
        / f"ingest_date={ingest_date}"
        / f"{name}.parquet"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    parquet.write_table(pa.table(columns), path)
    return path


def read_bronze_plays(warehouse, *columns):
    return rows_of(warehouse.table("bronze", "pbp").read(), *columns)


def test_all_feeds_round_trip_through_bronze(spark, raw, warehouse):
    feeds = open_archive(spark, str(DATA_DIR / "sf0.001"))
    for name, feed in FEEDS.items():
        raw.write(feed, feeds(name))
    ingest(raw, warehouse)
    for name in FEEDS:
        assert warehouse.feed(name).columns == feeds(name).columns
        assert_same_rows(warehouse.feed(name).to(feeds(name).schema), feeds(name))


def test_each_snapshot_is_loaded_once_with_its_lineage(spark, raw, warehouse):
    def write_snapshot(day):
        raw.write(
            PBP,
            literal_table(
                spark, [(1, 2024, day)], "play_id double, season int, ingest_date date"
            ),
        )

    for days in ([DAY_1], [], [DAY_1, DAY_2]):
        for day in days:
            write_snapshot(day)
        ingest(raw, warehouse)
    assert read_bronze_plays(warehouse, "ingest_date", "ingested_at IS NOT NULL") == [
        (DAY_1, True),
        (DAY_2, True),
    ]
    assert rows_of(inventory(raw, warehouse), "folder", "run_number", "row_count") == [
        (f"raw/pbp/season=2024/ingest_date={DAY_1}", 1, 1),
        (f"raw/pbp/season=2024/ingest_date={DAY_2}", 3, 1),
    ]
    skipped_df = warning_log(warehouse).read().filter("rule_name = 'landed_once'")
    assert rows_of(skipped_df, "run_number", "table_name", "violations") == [
        (3, "pbp", 1)
    ]


def test_late_arriving_file_in_ingested_snapshot_is_loaded_once(raw, warehouse):
    write_raw_plays(raw, DAY_1, "first", play_id=[1])
    ingest(raw, warehouse)
    files_before = set(warehouse.feed("pbp").inputFiles())
    write_raw_plays(raw, DAY_1, "second", play_id=[2, 3])
    write_raw_plays(raw, DAY_1, "third", play_id=["4"])
    with stopped_after_writing("bronze/pbp"):
        ingest(raw, warehouse)
    for _ in range(2):
        ingest(raw, warehouse)
    loaded_rows = read_bronze_plays(warehouse, "play_id", "_rescued_data")
    assert loaded_rows == [(None, '{"play_id":"4"}'), (1, None), (2, None), (3, None)]
    assert files_before < set(warehouse.feed("pbp").inputFiles())


def test_rewritten_snapshot_reusing_file_names_is_not_merged_with_original(
    raw, warehouse
):
    write_raw_plays(raw, DAY_1, "first", play_id=[1, 2, 3])
    ingest(raw, warehouse)
    write_raw_plays(raw, DAY_1, "first", play_id=[1])
    write_raw_plays(raw, DAY_1, "second", play_id=[2, 3])
    ingest(raw, warehouse)
    assert read_bronze_plays(warehouse, "play_id") == [(1,), (2,), (3,)]


def test_file_arriving_between_crash_and_replay_is_loaded_once(raw, warehouse):
    write_raw_plays(raw, DAY_1, "first", play_id=[1])
    with stopped_after_writing("bronze/pbp"):
        ingest(raw, warehouse)
    write_raw_plays(raw, DAY_1, "second", play_id=[2])
    ingest(raw, warehouse)
    assert read_bronze_plays(warehouse, "play_id") == [(1,), (2,)]


def test_crash_during_schema_write_does_not_lose_columns(raw, warehouse):
    write_raw_plays(raw, DAY_1, epa=[0.5])
    ingest(raw, warehouse)
    write_raw_plays(raw, DAY_2, cpoe=[9.0])
    with stopped_inside_note("bronze/pbp/"):
        ingest(raw, warehouse)
    ingest(raw, warehouse)
    assert read_bronze_plays(warehouse, "epa", "cpoe") == [(None, 9.0), (0.5, None)]


def test_ingests_from_filesystem_accessible_only_through_spark(spark, raw, warehouse):
    write_raw_plays(raw, DAY_1, "first", play_id=[1])
    write_raw_plays(raw, DAY_1, "second", play_id=[2.5])
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.mounted.link./lake", f"file://{raw.target}"
    )
    ingest(RawStore(spark, "viewfs://mounted/lake"), warehouse)
    assert read_bronze_plays(warehouse, "play_id", "_rescued_data") == [
        (None, '{"play_id":2.5}'),
        (1, None),
    ]


@pytest.mark.parametrize("table", ["audit/bronze_files", "bronze/pbp"])
def test_rebuild_atomically_reloads_current_files_and_ingest_resumes(
    spark, raw, warehouse, table
):
    raw.write(TEAMS, create_feed_df(spark, "teams", DEFAULT_ROWS["teams"]))
    write_raw_plays(raw, DAY_1, play_id=[1], dropped=[0])
    ingest(raw, warehouse)
    team_files = warehouse.feed("teams").inputFiles()

    write_raw_plays(raw, DAY_1, play_id=["corrected"])
    write_raw_plays(raw, DAY_2, play_id=["unseen"])
    with stopped_after_writing(table):
        rebuild(raw, warehouse, ["pbp"])
    assert read_bronze_plays(warehouse, "play_id") == [(1,)]
    rebuild(raw, warehouse, ["pbp"])
    write_raw_plays(raw, DAY_3, play_id=["later"])
    ingest(raw, warehouse)
    expected = [
        ("corrected", 2024, DAY_1),
        ("later", 2024, DAY_3),
        ("unseen", 2024, DAY_2),
    ]
    assert rows_of(warehouse.feed("pbp")) == expected
    assert warehouse.feed("teams").inputFiles() == team_files


def test_stream_reprocesses_from_start_after_rebuild(spark, raw, warehouse):
    for play_count, load in [(2, ingest), (3, lambda *args: rebuild(*args, ["pbp"]))]:
        raw.write(PBP, create_feed_df(spark, "pbp", map(carry, range(play_count))))
        load(raw, warehouse)
        assert collect_values(
            maintain_quality_metrics(warehouse.inbox("pbp"), warehouse).read(),
            "row_count",
        ) == [play_count]


@pytest.mark.parametrize("table", ["bronze/pbp", "audit/bronze_files"])
def test_crash_does_not_lose_or_duplicate_rows(raw, warehouse, table):
    write_raw_plays(raw, DAY_1, play_id=[1, 1])
    with stopped_after_writing(table):
        ingest(raw, warehouse)
    write_raw_plays(raw, DAY_2, play_id=[2])
    ingest(raw, warehouse)
    assert read_bronze_plays(warehouse, "play_id") == [(1,), (1,), (2,)]


def test_snapshot_can_be_overwritten_between_crash_and_next_run(spark, raw, warehouse):
    schema = "play_id double, season int, ingest_date date"
    raw.write(PBP, literal_table(spark, [(1, 2024, DAY_1)], schema))
    with stopped_after_writing("bronze/pbp"):
        ingest(raw, warehouse)
    raw.write(PBP, literal_table(spark, [(2, 2024, DAY_1)], schema))
    ingest(raw, warehouse)
    assert read_bronze_plays(warehouse, "play_id") == [(2,)]


def test_schema_evolution_handles_added_and_dropped_columns(raw, warehouse):
    for day, columns in {
        DAY_1: {"epa": [0.5]},
        DAY_2: {"epa": [1.5], "cpoe": [9.0]},
        DAY_3: {"cpoe": [8.0]},
    }.items():
        write_raw_plays(raw, day, **columns)
        ingest(raw, warehouse)
    assert read_bronze_plays(warehouse, "epa", "cpoe") == [
        (None, 8.0),
        (0.5, None),
        (1.5, 9.0),
    ]


def test_type_mismatches_are_rescued_per_file_counted_and_restored_for_pinned_columns(
    raw, warehouse
):
    write_raw_plays(raw, DAY_1, play_id=[1], goal_to_go=[1.0])
    write_raw_plays(raw, DAY_2, "first", play_id=[2, 3], goal_to_go=[1, None])
    write_raw_plays(raw, DAY_2, "second", play_id=[4], goal_to_go=[0.0])
    ingest(raw, warehouse)
    assert read_bronze_plays(warehouse, "play_id", "goal_to_go", "_rescued_data") == [
        (1, 1.0, None),
        (2, None, '{"goal_to_go":1}'),
        (3, None, None),
        (4, 0.0, None),
    ]
    assert rows_of(
        warning_log(warehouse).read(), "table_name", "rows_checked", "violations"
    ) == [("pbp", 4, 1)]
    assert rows_of(warehouse.feed("pbp"), "play_id", "goal_to_go") == [
        (1, 1.0),
        (2, 1.0),
        (3, None),
        (4, 0.0),
    ]


def test_season_comes_from_partition_path_and_files_with_old_mtime_are_ingested(
    spark, tmp_path, warehouse
):
    raw = RawStore(spark, str(tmp_path / "data lake"), "landing/football")
    write_raw_plays(raw, DAY_2, play_id=[1], season=[2024])
    ingest(raw, warehouse)
    os.utime(write_raw_plays(raw, DAY_1, play_id=[2], season=[1900]), (1e9, 1e9))
    ingest(raw, warehouse)
    assert collect_values(warehouse.feed("pbp"), "season") == [2024, 2024]


def test_ingest_raises_when_raw_layer_is_missing(raw, warehouse):
    with pytest.raises(FileNotFoundError, match="nothing has landed"):
        ingest(raw, warehouse)
