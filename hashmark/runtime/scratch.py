"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Mapping
from functools import cache
from itertools import cycle
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hashmark.runtime import files
from hashmark.runtime.parquet import write_parquet


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors. Its contents are deleted on application exit."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.gettempdir()
    return f"{_get_application_dir(spark, shared_dir)}/{prefix}-{uuid.uuid4().hex}"


@cache
def _get_application_dir(spark: SparkSession, shared: str) -> str:
    path = f"{shared.rstrip('/')}/hashmark-{uuid.uuid4().hex}"
    files.create_temp_dir(spark, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to scratch storage and read it back.

    The copy survives executor loss, truncates the lineage, supports column pruning, and gives the
    planner an actual size instead of an estimate.
    """
    return materialize_measured(df, {})[0]


def materialize_measured(
    df: DataFrame, measures: Mapping[str, str]
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and also return the SQL aggregates in ``measures``, without an extra pass over the data."""
    spark = df.sparkSession
    path = scratch_folder(spark, "rows")
    metrics = write_parquet(df, path, measures=measures)
    return spark.read.schema(df.schema).parquet(path), metrics


class RollingCopy:
    """Checkpoints the state of an iterative computation, alternately overwriting two directories."""

    def __init__(self, spark: SparkSession) -> None:
        self._paths = cycle([scratch_folder(spark, "state") for _ in range(2)])

    def store(
        self, df: DataFrame, measures: Mapping[str, str] | None = None
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint ``df`` like ``materialize_measured``. Only this state and the previous one remain readable."""
        path = next(self._paths)
        metrics = write_parquet(df, path, replace="everything", measures=measures)
        return df.sparkSession.read.schema(df.schema).parquet(path), metrics
