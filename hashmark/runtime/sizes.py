"""Size checks. Nothing is broadcast unless it is within ``spark.sql.autoBroadcastJoinThreshold``."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

SORT_TASK_SETTING = "spark.hashmark.sortTaskBytes"
SORT_TASK_BYTES = 256 * 2**20


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate (file size for a stored table) is within the broadcast threshold."""
    return int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= _get_broadcast_threshold(df)


def broadcast_if_small(df: DataFrame, most_rows: int) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the threshold, given ``most_rows`` as an upper bound on its row count.

    Spark overestimates the size of join output and would otherwise shuffle the other side unnecessarily.
    """
    return (
        broadcast(df)
        if most_rows * df._jdf.schema().defaultSize() <= _get_broadcast_threshold(df)
        else df
    )


def sorting_tasks(df: DataFrame, row_count: int) -> int:
    """Estimate the number of tasks needed to sort ``row_count`` rows, using the default size of each column type."""
    task_bytes = int(df.sparkSession.conf.get(SORT_TASK_SETTING, str(SORT_TASK_BYTES)))
    return math.ceil(row_count * df._jdf.schema().defaultSize() / task_bytes)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
