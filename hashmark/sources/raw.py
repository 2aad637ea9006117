"""The raw layer: one Parquet directory per dated snapshot.

    <target>/<prefix>/<feed>/[stat_type=X/][season=Y/]ingest_date=D/

Earlier snapshots are never modified, so corrections stay visible and any past state can be rebuilt.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
    substring_index,
)
from pyspark.sql.types import StructType

from hashmark.operators.columns import cast_columns
from hashmark.operators.drift import SOURCE_FILE
from hashmark.operators.snapshots import SNAPSHOT_DATE
from hashmark.runtime import (
    configure_wide_tables,
    gather_folders,
    map_concurrently,
    write_parquet,
)
from hashmark.sources.feeds import Feed

DEFAULT_PREFIX = "raw"
PARTITION_TYPES = {"season": "int", SNAPSHOT_DATE: "date"}
# Group 1 captures the snapshot directory relative to the prefix; group 2 captures the feed and stat type segments.
FILE_PATH_PATTERN = (
    r"/(([^/=]+(?:/stat_type=[^/]+)?)/(?:season=[^/]+/)?ingest_date=[^/]+)/[^/]+$"
)


def feed_subdir(feed: Feed, stat_type: str | None = None) -> str:
    """Return the directory of a feed or one of its stat types, relative to the prefix."""
    return feed.name if stat_type is None else f"{feed.name}/stat_type={stat_type}"


def extract_feed_subdir(file_path: Column) -> Column:
    """Extract the ``feed_subdir`` from a file path, or an empty string if the path does not match the layout."""
    return regexp_extract(file_path, FILE_PATH_PATTERN, 2)


@dataclass(frozen=True)
class RawStore:
    """Reads and writes the raw layer under ``<target>/<prefix>``."""

    spark: SparkSession
    target: str
    prefix: str = DEFAULT_PREFIX

    def __post_init__(self) -> None:
        if not self.target:
            raise ValueError("a target location is required for the raw layer")
        configure_wide_tables(self.spark)

    @property
    def root(self) -> str:
        return f"{self.target.rstrip('/')}/{self.prefix}"

    def path(self, feed: Feed, stat_type: str | None = None) -> str:
        """Return the directory of a feed or one of its stat types."""
        return f"{self.root}/{feed_subdir(feed, stat_type)}"

    def folder_of(self, file_path: Column) -> Column:
        """Return a file's snapshot directory, relative to the target."""
        return concat(
            lit(f"{self.prefix}/"), regexp_extract(file_path, FILE_PATH_PATTERN, 1)
        )

    def write(self, feed: Feed, source_df: DataFrame) -> int:
        """Write rows partitioned by season and ``ingest_date``, overwriting only the matching snapshots.

        Values are unchanged apart from casts to the feed's pinned types. Each stat type keeps the shared
        columns and its own measures; rows of unknown stat types are ignored. Empty input writes no files.
        Returns the number of rows written.
        """
        typed_df = cast_columns(source_df, feed.pinned_types)

        def write_stat_type(stat_type: str | None) -> int:
            df = typed_df
            if stat_type is not None:
                df = df.filter(col("stat_type") == stat_type).drop(
                    "stat_type", *feed.foreign_measures(stat_type)
                )
            df = gather_folders(df, feed.partition_columns)
            path = self.path(feed, stat_type)
            metric_exprs = {"rows": "count(*)"}
            return write_parquet(
                df,
                path,
                feed.partition_columns,
                replace="partitions",
                measures=metric_exprs,
            )["rows"]

        return sum(map_concurrently(self.spark, write_stat_type, feed.tables.values()))

    def read(
        self,
        feed: Feed,
        stat_type: str | None = None,
        paths: Sequence[str] = (),
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read a feed or stat type, optionally limited to ``paths``, and add each row's ``source_file``.

        ``season`` and ``ingest_date`` come from partition discovery. All files must have the same schema,
        which is inferred from one of them unless ``schema`` is provided.
        """
        base_path = self.path(feed, stat_type)
        reader = self.spark.read.options(basePath=base_path, pathGlobFilter="*.parquet")
        if schema:
            reader = reader.schema(
                StructType(
                    [
                        field
                        for field in schema
                        if field.name not in feed.partition_columns
                    ]
                )
            )
        df = reader.parquet(*(paths or [base_path]))
        return cast_columns(
            df.withColumn(SOURCE_FILE, col("_metadata.file_path")), PARTITION_TYPES
        )

    def inventory(self) -> DataFrame:
        """Return one row per snapshot directory with its ``row_count``. Only file footers are read."""
        reader = self.spark.read.schema(StructType()).option(
            "recursiveFileLookup", True
        )
        files_df = (
            reader.parquet(self.root)
            .groupBy(col("_metadata.file_path").alias(SOURCE_FILE))
            .count()
        )
        snapshots_df = files_df.groupBy(
            regexp_extract(SOURCE_FILE, FILE_PATH_PATTERN, 1).alias("levels")
        ).sum("count")

        def extract_partition_value(name: str) -> Column:
            return nullif(regexp_extract("levels", f"/{name}=([^/]+)", 1), lit(""))

        return snapshots_df.filter("levels != ''").select(
            concat(lit(f"{self.prefix}/"), "levels").alias("folder"),
            substring_index("levels", "/", 1).alias("dataset"),
            extract_partition_value("stat_type").alias("stat_type"),
            *(
                extract_partition_value(name).try_cast(dtype).alias(name)
                for name, dtype in PARTITION_TYPES.items()
            ),
            col("sum(count)").alias("row_count"),
        )
