"""Tests for input partition sizing when scanning stored tables. All test data is synthetic."""

import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql.functions import spark_partition_id

from hashmark.sources.feeds import open_archive
from tests.support.compare import collect_values

ROWS_PER_MB = 2**17


def write_random_parquet(path, row_count):
    table = pa.table({"epa": np.random.default_rng(1).random(row_count)})
    path.parent.mkdir(exist_ok=True)
    parquet.write_table(
        table,
        path,
        row_group_size=ROWS_PER_MB,
        use_dictionary=False,
        compression="none",
    )


def get_max_partition_rows(spark, path, cores):
    session = spark.newSession()
    session.conf.set("spark.sql.leafNodeDefaultParallelism", cores)
    return max(
        collect_values(
            open_archive(session, str(path))("pbp")
            .groupBy(spark_partition_id())
            .count(),
            "count",
        )
    )


def test_partition_size_is_bounded_for_large_table(spark, tmp_path):
    write_random_parquet(tmp_path / "pbp.parquet", 40 * ROWS_PER_MB)
    assert get_max_partition_rows(spark, tmp_path, cores=1) <= 16 * ROWS_PER_MB


def test_many_small_files_do_not_force_large_files_into_one_partition(spark, tmp_path):
    for index, row_count in enumerate([4 * ROWS_PER_MB] * 4 + [1] * 24):
        write_random_parquet(tmp_path / "pbp.parquet" / f"{index}.parquet", row_count)
    assert get_max_partition_rows(spark, tmp_path, cores=4) < 5 * ROWS_PER_MB
