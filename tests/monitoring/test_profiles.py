import math

import pytest

from hashmark.monitoring.profiles import bronze_cardinalities, profile_doubles
from hashmark.runtime import literal_table
from tests.support.compare import rows_of, run_library_query
from tests.support.league import make_play, write_archive


def test_infers_narrowest_safe_type_for_each_column(spark):
    columns = {
        "flag": [0.0, -0.0, 1.0],
        "yards": [-(2.0**31), 5.0, None],
        "serial": [2.0**31, 0.0, 0.0],
        "huge": [2.0**63, 0.0, 0.0],
        "value": [0.5, math.nan, math.inf],
        "unused": [None, None, None],
    }
    df = literal_table(
        spark,
        zip(*columns.values(), strict=True),
        ", ".join(f"{name} double" for name in columns),
    )
    assert rows_of(profile_doubles(df).drop("min_value", "max_value")) == [
        ("flag", 0, 0, 2, 0, "tinyint"),
        ("huge", 0, 0, 2, 0, "double"),
        ("serial", 0, 0, 2, 0, "bigint"),
        ("unused", 3, 0, 0, 0, "double"),
        ("value", 0, 2, 1, 1, "double"),
        ("yards", 1, 0, 2, 0, "int"),
    ]


def test_cardinality_estimates_are_close_to_exact_counts(spark, rough_archive):
    exact_counts = {
        row["scope"]: row
        for row in run_library_query("exact_cardinalities", rough_archive).to_pylist()
    }
    estimates = {
        row.scope: row for row in bronze_cardinalities(spark, rough_archive).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    for scope, estimate in estimates.items():
        assert estimate.row_count == exact_counts[scope]["row_count"]
        for name in ("games", "plays", "players"):
            assert estimate[name] == pytest.approx(
                exact_counts[scope][name], rel=0.03, abs=1
            )


def test_cardinalities_are_zero_for_null_keys(spark, tmp_path):
    archive_path = write_archive(tmp_path, pbp=[make_play(1, game_id=None)])
    assert rows_of(bronze_cardinalities(spark, archive_path)) == [
        ("2024", 1, 0, 0, 0),
        ("all", 1, 0, 0, 0),
    ]
