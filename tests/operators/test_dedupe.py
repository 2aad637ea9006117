import math

import pytest

from hashmark.operators import dedupe
from hashmark.operators.curation import TableSpec, clean_rows
from hashmark.operators.dedupe import least_rows, rank_duplicates
from hashmark.runtime import literal_table
from tests.support.compare import rows_of, collect_values
from tests.support.disturb import LARGE_DATA_CONF, get_final_plan, settings

SCHEMA = "id int, value double, text string"
ROWS = [
    (1, math.nan, "a"),
    (1, math.inf, "z"),
    (2, 0.0, "a"),
    (2, None, "z"),
    (3, 1.0, "a"),
    (3, 1.0, "Z"),
]
EXPECTED_MIN_ROWS = [(1, math.inf, "z"), (2, None, "z"), (3, 1.0, "Z")]


def winners(rows):
    """Return the minimum row per key, using the key-hash deduplication path."""
    history = rows.selectExpr("*", "current_date() AS ingest_date")
    return clean_rows(history, TableSpec(["id"], bulky=True)).drop("ingest_date")


@pytest.mark.parametrize("choose", [lambda rows: least_rows(rows, ["id"]), winners])
def test_orders_nulls_first_nan_last_and_strings_by_code_point(spark, choose):
    assert rows_of(choose(literal_table(spark, ROWS, SCHEMA))) == EXPECTED_MIN_ROWS


def test_hash_collision_does_not_merge_distinct_keys(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "_fingerprint", lambda keys: "bigint(id % 2)")
    df = literal_table(spark, [*ROWS, (5, 2.0, "alone")], SCHEMA)
    assert rows_of(winners(df)) == [*EXPECTED_MIN_ROWS, (5, 2.0, "alone")]


def test_duplicates_are_reduced_before_shuffle(spark):
    plan = get_final_plan(
        least_rows(spark.range(1000).selectExpr("id % 2 AS key", "id"), ["key"])
    )
    assert "Partial" in plan.split("Exchange")[-1]


def test_exact_duplicates_of_skewed_null_key_get_consecutive_ranks(spark):
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "'same' AS text"
    )
    with settings(
        spark,
        {**LARGE_DATA_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        ranked = rank_duplicates(df, ["key"], "place")
        assert collect_values(ranked.filter("key IS NULL"), "place") == list(
            range(1, 301)
        )
        assert collect_values(ranked.filter("key IS NOT NULL"), "place") == [1] * 600
