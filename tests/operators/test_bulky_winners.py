"""Tests for deduplicating large rows when there are too many duplicate keys to broadcast."""

import pytest
from pyspark.sql.functions import spark_partition_id

from hashmark.operators.curation import TableSpec, clean_rows
from tests.support.compare import rows_of, collect_values
from tests.support.disturb import LARGE_DATA_CONF, settings

SPEC = TableSpec(["key"], bulky=True)
SMALL_TASKS_CONF = {**LARGE_DATA_CONF, "spark.hashmark.sortTaskBytes": "4000"}


def create_history_df(spark, row_count, key_expr):
    return spark.range(row_count).selectExpr(
        f"{key_expr} AS key", "id", "DATE '2024-09-09' AS ingest_date"
    )


@pytest.mark.parametrize("keys", [1000, 3000])
def test_partition_size_stays_bounded_as_table_grows(spark, keys):
    with settings(spark, SMALL_TASKS_CONF):
        clean_df = clean_rows(create_history_df(spark, 2 * keys, "id DIV 2"), SPEC)
        assert rows_of(clean_df, "key", "id") == [(key, 2 * key) for key in range(keys)]
        assert (
            max(collect_values(clean_df.groupBy(spark_partition_id()).count(), "count"))
            < 120
        )


def test_skewed_key_exceeding_task_size_deduplicates_to_one_row(spark):
    with settings(spark, SMALL_TASKS_CONF):
        clean_df = clean_rows(create_history_df(spark, 1000, "least(id, 2)"), SPEC)
        assert rows_of(clean_df, "key", "id") == [(0, 0), (1, 1), (2, 2)]


def test_drops_rows_with_null_keys(spark):
    with settings(spark, SMALL_TASKS_CONF):
        assert clean_rows(create_history_df(spark, 3, "bigint(NULL)"), SPEC).isEmpty()
