"""Tests for task sizing when ranking duplicates with too few session shuffle partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from hashmark.operators.dedupe import rank_duplicates
from tests.support.compare import rows_of, collect_values
from tests.support.disturb import settings
from tests.support.events import recorded_writers

SMALL_TASKS_CONF = {"spark.hashmark.sortTaskBytes": "4000"}


@pytest.mark.parametrize("row_count", [2000, 6000])
def test_task_size_is_bounded_as_table_grows(spark, row_count):
    with settings(spark, SMALL_TASKS_CONF):
        ranked = rank_duplicates(
            spark.range(row_count).selectExpr("id DIV 2 AS key", "id"), ["key"], "place"
        )
        assert rows_of(ranked, "id", "place") == [
            (row_id, row_id % 2 + 1) for row_id in range(row_count)
        ]
        duplicates_per_partition = (
            ranked.filter("place > 1").groupBy(spark_partition_id()).count()
        )
        assert max(collect_values(duplicates_per_partition, "count")) < 130


def test_task_size_is_bounded_for_skewed_key(spark, tmp_path):
    duplicates = spark.range(4000, numPartitions=20).selectExpr(
        "bigint(0) AS key", "id"
    )
    with settings(spark, {**SMALL_TASKS_CONF, "spark.hashmark.smallGroupRows": "2"}):
        with recorded_writers(spark, tmp_path / "log") as tasks:
            ranked = rank_duplicates(duplicates, ["key"], "place")
        assert rows_of(ranked, "id", "place") == [
            (row_id, row_id + 1) for row_id in range(4000)
        ]
    assert max(rows_written for rows_written, _ in tasks) < 260
