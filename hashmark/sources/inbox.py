"""Batch and streaming reads of an append-only Parquet directory, such as a bronze table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hashmark.operators.lookups import lookup, materialize_for_broadcast

INBOX_FILE = "_inbox_file"
MAX_NAMED_FILES = 10_000
# By default, a file stream ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Inbox:
    """An append-only source that can be streamed and re-read later, so jobs do not need their own copy.

    Both batch and streaming reads add the source file path as ``INBOX_FILE`` and apply ``prepare``. If
    ``files_per_batch`` is unset, a micro-batch includes all available files. A new ``generation`` means
    that the directory has been rebuilt.
    """

    spark: SparkSession
    path: str
    schema: StructType
    files_per_batch: int | None = None
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df
    generation: int = 0

    def stream(self) -> DataFrame:
        """Read the directory as a streaming DataFrame."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFileAge", MAX_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return self._prepared(reader.parquet(self.path))

    def read(self) -> DataFrame:
        """Read all currently available rows as a batch DataFrame."""
        return self._prepared(self.spark.read.schema(self.schema).parquet(self.path))

    def read_files(self, files_df: DataFrame) -> DataFrame:
        """Read the files listed in ``files_df[INBOX_FILE]``. Up to ``MAX_NAMED_FILES``, other files are pruned."""
        paths_df = files_df.select(INBOX_FILE).distinct()
        paths = [path for (path,) in paths_df.take(MAX_NAMED_FILES + 1)]
        if len(paths) <= MAX_NAMED_FILES:
            return self.read().filter(col(INBOX_FILE).isin(paths))
        return lookup(
            self.read(), materialize_for_broadcast(paths_df), [INBOX_FILE], "left_semi"
        )

    def _prepared(self, df: DataFrame) -> DataFrame:
        return self.prepare(df.withColumn(INBOX_FILE, col("_metadata.file_path")))
