from pathlib import Path

import pytest

from hashmark.runtime import literal_table
from hashmark.sources.feeds import PARTICIPATION, PBP, TRACKING
from hashmark.sources.raw import RawStore
from tests.support.compare import rows_of, collect_values
from tests.support.league import DAY_1, DAY_2, create_feed_df

SCHEMA = "play_id double, season int, ingest_date date"


def test_write_overwrites_only_matching_partitions(spark, raw):
    raw.write(
        PBP,
        literal_table(
            spark, [(1, 2023, DAY_2), (2, 2024, DAY_1), (3, 2024, DAY_2)], SCHEMA
        ),
    )
    assert (
        raw.write(
            PBP, literal_table(spark, [(4, 2024, DAY_2), (4, 2024, DAY_2)], SCHEMA)
        )
        == 2
    )
    assert raw.write(PBP, literal_table(spark, [], SCHEMA)) == 0
    assert collect_values(raw.read(PBP), "play_id") == [1, 2, 4, 4]
    assert rows_of(raw.inventory(), "folder", "row_count") == [
        ("raw/pbp/season=2023/ingest_date=2024-09-10", 1),
        ("raw/pbp/season=2024/ingest_date=2024-09-09", 1),
        ("raw/pbp/season=2024/ingest_date=2024-09-10", 2),
    ]


def test_empty_input_writes_no_files(spark, raw):
    raw.write(PBP, literal_table(spark, [], SCHEMA))
    assert not list(Path(raw.target).rglob("*.parquet"))
    assert raw.inventory().isEmpty()


def test_pinned_column_types_are_consistent_across_seasons(spark, raw):
    raw.write(
        PARTICIPATION,
        literal_table(spark, [(1, 2022, DAY_1)], SCHEMA.replace("double", "int")),
    )
    raw.write(
        PARTICIPATION,
        literal_table(spark, [(2.9, 2023, DAY_1), (1e30, 2023, DAY_1)], SCHEMA),
    )
    landed_df = raw.read(PARTICIPATION)
    assert dict(landed_df.dtypes)["play_id"] == "bigint"
    assert collect_values(landed_df, "play_id") == [None, 1, 2]


def test_each_stat_type_has_its_own_partition_and_metric_columns(spark, raw):
    stat_types = ("passing", "receiving", "kicking")
    rows = [
        {"stat_type": name, "season": 2024, "ingest_date": DAY_1, "avg_cushion": 5.0}
        for name in stat_types
    ]
    assert raw.write(TRACKING, create_feed_df(spark, TRACKING.name, rows)) == 2

    receiving_df = raw.read(TRACKING, "receiving")
    assert "avg_time_to_throw" not in receiving_df.columns
    assert rows_of(receiving_df, "season", "ingest_date", "avg_cushion") == [
        (2024, DAY_1, 5.0)
    ]
    assert all("/stat_type=receiving/" in path for path in receiving_df.inputFiles())


def test_target_is_required(spark):
    with pytest.raises(ValueError, match="target"):
        RawStore(spark, "")
