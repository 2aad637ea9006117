import math
import re

from hashmark.operators.changes import diff_snapshots, merge_scd2_versions
from hashmark.runtime import literal_table
from tests.support.compare import rows_of
from tests.support.disturb import (
    LARGE_DATA_CONF,
    get_final_plan,
    recorded_shuffles,
    settings,
)
from tests.support.league import DAY_1, DAY_2, DAY_3


def test_detects_changes_between_consecutive_snapshots(spark):
    versions = {
        1: {DAY_1: (math.nan, None), DAY_2: (math.nan, None), DAY_3: (math.nan, None)},
        2: {DAY_1: (1.0, None), DAY_2: (2.0, ""), DAY_3: (2.0, "")},
        3: {DAY_1: (1.0, "a"), DAY_3: (1.0, "a")},
        None: {DAY_2: (1.0, "a")},
    }
    rows = [
        (key, 2024, *values, day)
        for key, values_by_day in versions.items()
        for day, values in values_by_day.items()
    ]
    history_df = literal_table(
        spark, rows, "id int, season int, yards double, note string, ingest_date date"
    )
    assert rows_of(diff_snapshots(history_df, ["id"], ["season"])) == [
        (2024, DAY_2, 2, DAY_1, "changed", "note,yards"),
        (2024, DAY_2, 3, DAY_1, "removed", None),
        (2024, DAY_3, 3, DAY_2, "added", None),
    ]


def test_scd2_version_closes_when_value_changes_or_key_is_absent(spark):
    teams = {
        "stays": {DAY_1: None, DAY_2: None, DAY_3: None},
        "skips": {DAY_1: "A", DAY_3: "A"},
    }
    teams["moves"] = {DAY_1: "A", DAY_2: "B"}
    rows = [
        (key, team, day)
        for key, team_by_day in teams.items()
        for day, team in team_by_day.items()
    ]
    snapshots_df = literal_table(
        spark, rows, "id string, team string, ingest_date date"
    )
    assert rows_of(
        merge_scd2_versions(None, snapshots_df, [DAY_1, DAY_2, DAY_3], "id", ["team"])
    ) == [
        ("moves", 1, "A", DAY_1, DAY_2, False),
        ("moves", 2, "B", DAY_2, DAY_3, False),
        ("skips", 1, "A", DAY_1, DAY_2, False),
        ("skips", 2, "A", DAY_3, None, True),
        ("stays", 1, None, DAY_1, None, True),
    ]


def test_diff_detects_value_moved_between_columns_and_ignores_dropped_duplicates(spark):
    rows = [
        (1, 5, None, DAY_1),
        (1, None, 5, DAY_2),
        (2, 1, 1, DAY_1),
        (2, 1, 1, DAY_2),
        (2, 9, 9, DAY_2),
    ]
    history_df = literal_table(spark, rows, "id int, a int, b int, ingest_date date")
    assert rows_of(diff_snapshots(history_df, ["id"], []), "id", "changed_columns") == [
        (1, "a,b")
    ]


def test_change_detection_hashes_text_columns_instead_of_shuffling_them(spark):
    rows = [
        (key, 2024, f"text {day if key == 1 else ''}", day)
        for key in range(9)
        for day in (DAY_1, DAY_2)
    ]
    history_df = literal_table(
        spark, rows, "id int, season int, play_desc string, ingest_date date"
    )
    with settings(spark, LARGE_DATA_CONF), recorded_shuffles() as shuffles:
        plan = get_final_plan(diff_snapshots(history_df, ["id"], ["season"]))
    assert not any("play_desc" in columns for columns in shuffles)
    assert re.search(r"unhex\(md5\(cast\(\S*play_desc.* AS content", plan)


def test_detects_changes_within_null_scope(spark):
    rows = [(1, None, 3, DAY_1), (1, None, 4, DAY_2)]
    history_df = literal_table(
        spark, rows, "id int, season int, yards int, ingest_date date"
    )
    assert rows_of(diff_snapshots(history_df, ["id"], ["season"]), "change") == [
        ("changed",)
    ]
