import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from hashmark.operators.sequences import BLOCK, MAX, MIN, SUM, order_within_groups
from tests.support.compare import assert_same_rows, rows_of, collect_values
from tests.support.disturb import (
    LARGE_DATA_CONF,
    get_final_plan,
    simulate_shuffle_loss,
    settings,
)


@pytest.fixture(autouse=True)
def small_blocks(spark):
    with settings(
        spark,
        {**LARGE_DATA_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield


@pytest.fixture
def rows(spark):
    """Return many small groups plus a skewed null-key group holding a third of the rows.

    Values are null throughout the first half of the rows.
    """
    value = "if(id < 600 OR id % 7 = 0, NULL, pmod(xxhash64(id), 100)) AS value"
    return spark.range(1200).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 50) AS team", value
    )


@pytest.mark.parametrize("by", [["team"], []], ids=["grouped", "whole table"])
def test_running_aggregates_match_window_functions(rows, by):
    value = col("value")
    sequences = (
        order_within_groups(rows, by, ["id"])
        .running(SUM, {"total": value})
        .running(MIN, {"least": value})
    )
    actual = sequences.running(MAX, {"record": value}, include_current=False).rows

    running_window = Window.partitionBy(*by).orderBy("id")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    aggregates = {
        "total": F.sum(value).over(running_window),
        "least": F.min(value).over(running_window),
    }
    assert_same_rows(
        actual,
        rows.withColumns({**aggregates, "record": F.max(value).over(preceding_window)}),
    )


def test_row_numbers_reset_per_group_and_continue_across_blocks(rows):
    expected = rows.withColumn(
        "place", F.row_number().over(Window.partitionBy("team").orderBy("value", "id"))
    )
    assert_same_rows(
        order_within_groups(rows, ["team"], ["value", "id"]).numbered("place").rows,
        expected,
    )


def test_skewed_group_is_split_even_when_sort_keys_tie(rows):
    blocks = (
        order_within_groups(rows.withColumn("tie", lit(0)), ["team"], ["tie"])
        .frame.groupBy(BLOCK)
        .count()
    )
    assert max(collect_values(blocks, "count")) < 250


def test_balanced_groups_are_not_split(rows):
    assert (
        order_within_groups(rows.filter("team IS NOT NULL"), ["team"], ["id"]).blocks
        is None
    )


def test_global_row_numbers_are_consecutive_without_second_shuffle(rows):
    numbered = order_within_groups(rows, [], [desc("id")]).numbered("place").rows
    assert rows_of(numbered, "place", "id") == [
        (row_number, 1200 - row_number) for row_number in range(1, 1201)
    ]
    row_side, offset_side = get_final_plan(numbered).split("BroadcastExchange")
    assert "Exchange" not in row_side and "partial_count" in offset_side


def test_row_numbers_are_stable_after_shuffle_loss(spark, rows):
    numbered = (
        order_within_groups(rows.repartition(5), ["team"], ["value", "id"])
        .numbered("place")
        .rows
    )
    before = rows_of(numbered)
    simulate_shuffle_loss(spark)
    assert rows_of(numbered) == before


def test_empty_input_returns_no_rows(rows):
    assert (
        order_within_groups(rows.filter("id < 0"), [], ["id"])
        .numbered("place")
        .rows.isEmpty()
    )
