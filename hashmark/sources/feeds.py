"""Definitions of the seven source feeds: season coverage, snapshot partitioning and pinned column types."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hashmark.operators.snapshots import SNAPSHOT_DATE, as_of, get_snapshot_sizes
from hashmark.runtime import (
    configure_wide_tables,
    files,
    literal_table,
    map_concurrently,
)

FeedReader = Callable[[str], DataFrame]
"""Returns a feed's DataFrame by name, or raises ``FileNotFoundError`` if the feed has never been loaded."""


@dataclass(frozen=True)
class Feed:
    """Configuration for a source dataset.

    first_season  first season covered; None for a feed that is always extracted in full
    season_lag    number of seasons the feed lags behind the current season
    stat_types    feed variants, each mapped to the measures specific to it
    table_prefix  prefix for the variants' bronze table names
    pinned_types  target types for columns whose type drifts between seasons, applied on landing
    leading       leading source columns, through the last one used as a raw-layer partition column
    scheduled     whether scheduled landing runs include the feed
    """

    name: str
    first_season: int | None = None
    season_lag: int = 0
    stat_types: Mapping[str, Sequence[str]] = field(default_factory=dict)
    table_prefix: str = ""
    pinned_types: Mapping[str, str] = field(default_factory=dict)
    leading: Sequence[str] = ()
    scheduled: bool = True

    @property
    def is_seasonal(self) -> bool:
        return self.first_season is not None

    @property
    def scope(self) -> tuple[str, ...]:
        """The columns that define the scope of a snapshot."""
        if self.stat_types:
            return ("stat_type", "season")
        return ("season",) if self.is_seasonal else ()

    @property
    def partition_columns(self) -> tuple[str, ...]:
        """The partition columns under the feed or stat type directory."""
        return ("season", SNAPSHOT_DATE) if self.is_seasonal else (SNAPSHOT_DATE,)

    @property
    def tables(self) -> dict[str, str | None]:
        """A mapping from bronze table name to stat type."""
        return {
            f"{self.table_prefix}_{stat_type}": stat_type
            for stat_type in self.stat_types
        } or {self.name: None}

    def coverage(self, current_season: int) -> range:
        """Return the seasons available from the source."""
        return range(self.first_season, current_season - self.season_lag + 1)

    def foreign_measures(self, stat_type: str) -> list[str]:
        """Return the measure columns of all other stat types."""
        return [
            name
            for other_type, names in self.stat_types.items()
            if other_type != stat_type
            for name in names
        ]


PBP = Feed(
    "pbp",
    first_season=1999,
    pinned_types={"goal_to_go": "double", "xyac_median_yardage": "double"},
    leading=("game_id", "play_id", "season"),
)
SCHEDULES = Feed("schedules", first_season=1999, leading=("game_id", "season"))
PLAYERS = Feed("players")
TEAMS = Feed("teams")
PARTICIPATION = Feed(
    "participation",
    first_season=2016,
    season_lag=1,
    pinned_types={"play_id": "bigint"},
    leading=("game_id", "play_id", "season"),
    scheduled=False,
)
TRACKING = Feed(
    "nextgen_stats",
    first_season=2016,
    stat_types={
        "passing": ("avg_time_to_throw", "aggressiveness"),
        "receiving": ("avg_separation", "avg_cushion"),
        "rushing": ("avg_time_to_los", "efficiency"),
    },
    table_prefix="nextgen",
    leading=("player_gsis_id", "stat_type", "season"),
)
CHARTING = Feed(
    "pfr_advstats",
    first_season=2018,
    stat_types={
        "pass": ("passing_bad_throws", "times_pressured"),
        "rush": ("rushing_yards_after_contact", "rushing_broken_tackles"),
        "rec": ("receiving_drop", "receiving_broken_tackles"),
        "def": ("def_tackles_combined", "def_missed_tackles"),
    },
    table_prefix="pfr",
    leading=("game_id", "pfr_player_id", "stat_type", "season"),
)
FEEDS = {
    feed.name: feed
    for feed in (PBP, SCHEDULES, PLAYERS, TEAMS, PARTICIPATION, TRACKING, CHARTING)
}
SCHEDULED_FEEDS = [name for name, feed in FEEDS.items() if feed.scheduled]
BRONZE_TABLES = [table for feed in FEEDS.values() for table in feed.tables]


def open_archive(spark: SparkSession, archive_dir: str) -> FeedReader:
    """Return a reader for a directory that stores each feed's snapshot history as ``<feed>.parquet``."""
    configure_wide_tables(spark)

    @cache
    def read_feed(name: str) -> DataFrame:
        path = f"{archive_dir}/{name}.parquet"
        if not files.exists(spark, path):
            raise FileNotFoundError(f"there is no {path}")
        return spark.read.parquet(path)

    return read_feed


def feeds_as_of(read_feed: FeedReader, as_of_date: date) -> FeedReader:
    """Return a reader that excludes snapshots taken after ``as_of_date``."""
    return lambda name: as_of(read_feed(name), as_of_date)


def list_snapshots(
    spark: SparkSession, read_feed: FeedReader, feed_names: Iterable[str]
) -> DataFrame:
    """Return the row count of each snapshot of the given feeds. Scope columns that a feed lacks are null."""
    empty_df = literal_table(
        spark,
        [],
        "dataset string, stat_type string, season int, ingest_date date, row_count long",
    )

    def count_snapshot_rows(name: str) -> DataFrame:
        try:
            history_df = read_feed(name)
        except FileNotFoundError:
            return empty_df
        return get_snapshot_sizes(history_df, FEEDS[name].scope).withColumn(
            "dataset", lit(name)
        )

    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union, map_concurrently(spark, count_snapshot_rows, feed_names), empty_df
    )
