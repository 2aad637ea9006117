"""Spark session creation and configuration."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# These settings affect query execution, never query results.
PLAN_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which whole-stage codegen over all play columns exceeds.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
# A play takes about 35 bytes in Parquet and 1,000 in memory, so input partitions are sized for the decoded rows.
WIDE_TABLE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    # The default 4 MB open cost overweights small files, skewing most rows to the few tasks that read large files.
    "spark.sql.files.openCostInBytes": "512k",
    # Write rows directly to their partition files. A task sorts the remaining rows only once this many are open.
    # The limit allows one writer per season, since a task may hold rows from every season.
    "spark.sql.maxConcurrentOutputFileWriters": "48",
}


def build_session(app_name: str = "hashmark") -> SparkSession:
    """Start or join a session. The master, sizing and ``spark.checkpoint.dir`` are left to the cluster."""
    return configure(
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def configure(
    spark: SparkSession, extra_settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Apply ``PLAN_SETTINGS`` and ``extra_settings`` without overriding values already set on the session."""
    for key, value in {**PLAN_SETTINGS, **(extra_settings or {})}.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def configure_wide_tables(spark: SparkSession) -> SparkSession:
    """Configure a session to read and write wide tables with a bounded task size, regardless of table size."""
    return configure(spark, WIDE_TABLE_SETTINGS)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python tuples via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
