"""Parquet writer utilities. All Parquet writes go through this module."""

from collections.abc import Mapping, Sequence
from typing import Any, Literal

from pyspark.sql import DataFrame, Observation

from hashmark.functions.expressions import to_aliased_columns

WIDE_TABLE_COLUMNS = 50
WIDE_TABLE_ENCODING = {
    # Dictionary encoding costs more than compressing plain-encoded pages, and saves less space.
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Unlike min/max statistics, which are kept, size statistics do not help Spark with data skipping.
    "parquet.size.statistics.enabled": "false",
    # Each open file buffers one uncompressed page per column.
    "parquet.page.row.count.limit": "8192",
}


def is_wide(rows: DataFrame) -> bool:
    """Return whether ``rows`` has enough columns to be far larger in memory than in Parquet."""
    return len(rows.columns) >= WIDE_TABLE_COLUMNS


def encoding_options(rows: DataFrame) -> dict[str, str]:
    """Return the Parquet write options for ``rows``. Narrow tables use the session defaults."""
    return dict(WIDE_TABLE_ENCODING) if is_wide(rows) else {}


def gather_folders(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance a wide DataFrame by ``partition_by`` if its output partition count reaches the open writer limit.

    Otherwise each task would sort its entire input, which is a whole row group regardless of size.
    Counting the output partitions triggers a Spark job.
    """
    max_writers = int(
        rows.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    )
    if not is_wide(rows) or rows.select(*partition_by).distinct().count() < max_writers:
        return rows
    return rows.hint("rebalance", *partition_by)


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    replace: Literal["nothing", "partitions", "everything"] = "nothing",
    measures: Mapping[str, str] | None = None,
) -> dict[str, Any]:
    """Write ``rows`` to Parquet and return the SQL aggregates in ``measures``, observed during the write.

    ``replace`` selects the overwrite mode: fail if the path exists, overwrite only the partitions present
    in ``rows``, or overwrite the whole directory. The write does not add a shuffle.
    """
    observation = Observation()
    if measures:
        rows = rows.observe(observation, *to_aliased_columns(measures))
    overwrite_mode = "dynamic" if replace == "partitions" else "static"
    writer = rows.write.options(
        partitionOverwriteMode=overwrite_mode, **encoding_options(rows)
    )
    writer.parquet(
        path, "error" if replace == "nothing" else "overwrite", list(partition_by)
    )
    return observation.get if measures else {}
