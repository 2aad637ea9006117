"""Helpers for overriding Spark configuration, injecting failures and inspecting query plans."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from hashmark.operators.sequences import SMALL_GROUP_SETTING
from hashmark.runtime import files, write_parquet
from hashmark.sources import warehouse

# Force small inputs through the code paths for skewed tables that are too large to broadcast.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SMALL_GROUP_SETTING: "2",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_after_writing(table: str) -> Iterator[None]:
    """Inject and expect a crash right after a job writes rows to ``<layer>/<name>``, before it commits metadata."""

    def write_then_fail(df: DataFrame, path: str, *args, **kwargs) -> dict:
        metrics = write_parquet(df, path, *args, **kwargs)
        if path.rpartition("/")[0].endswith(table):
            raise InterruptedError("stopped by the test")
        return metrics

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(warehouse, "write_parquet", write_then_fail)
        yield


@contextmanager
def stopped_inside_note(name: str) -> Iterator[None]:
    """Inject and expect a crash halfway through writing a metadata file whose path contains ``name``."""
    original_write_bytes = files.write_bytes

    def write_half_then_fail(spark: SparkSession, path: str, content: bytes) -> None:
        original_write_bytes(
            spark, path, content[: len(content) // 2] if name in path else content
        )
        if name in path:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(files, "write_bytes", write_half_then_fail)
        yield


@contextmanager
def recorded_shuffles() -> Iterator[list[set[str]]]:
    """Yield a list that accumulates ``get_shuffled_columns`` for every table or intermediate result a job writes."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args) -> None:
        shuffles.extend(get_shuffled_columns(writer._df))
        original_write(writer, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield shuffles


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Run a query and return the column names in each shuffle. A reused exchange is counted once."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_ids = re.findall(
        r"\bExchange \((\d+)\)", plan.split("== Initial Plan ==")[0]
    )
    return [
        set(re.findall(r"(\w+)#", re.search(rf"\({node_id}\) Exchange\n(.*)", plan)[1]))
        for node_id in exchange_ids
    ]


def simulate_shuffle_loss(spark: SparkSession) -> None:
    """Unregister all existing shuffle map outputs to simulate executor loss."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
