"""Select snapshots from a history table that holds every dated extract of a source.

A snapshot is a full extract of its *scope*, which is identified by columns such as ``season``. With
no scope columns, each snapshot covers the whole table.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lag, lead, struct

from hashmark.functions.expressions import quoted
from hashmark.operators.lookups import lookup
from hashmark.runtime import literal_table

SNAPSHOT_DATE = "ingest_date"
MAX_BROADCAST_SNAPSHOTS = 10_000


def get_latest_dates(history: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the latest snapshot date for each scope."""
    return history.groupBy(*scope).agg(F.max(SNAPSHOT_DATE).alias(SNAPSHOT_DATE))


def get_latest_snapshot(history: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return all rows of each scope's latest snapshot, which excludes rows deleted at the source."""
    return filter_to_snapshots(history, get_latest_dates(history, scope), scope)


def filter_to_snapshots(
    history: DataFrame, snapshots: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Filter ``history`` to the given snapshots using a null-safe semi-join.

    ``snapshots`` is evaluated eagerly to check its size. If small enough, it is broadcast and a date
    filter is added to prune partitions and row groups.
    """
    join_keys = [SNAPSHOT_DATE, *scope]
    keys_df = snapshots.select(*map(quoted, join_keys))
    key_rows = keys_df.take(MAX_BROADCAST_SNAPSHOTS + 1)
    if len(key_rows) <= MAX_BROADCAST_SNAPSHOTS:
        keys_df = broadcast(
            literal_table(history.sparkSession, key_rows, keys_df.schema)
        )
        dates = {row[0] for row in key_rows}
        if dates and all(type(day) is date for day in dates):
            literals = ", ".join(f"DATE '{day}'" for day in sorted(dates))
            history = history.filter(f"{SNAPSHOT_DATE} IN ({literals})")
    return lookup(history, keys_df, join_keys, "left_semi", nulls_match=True)


def as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the snapshots ingested on or before ``as_of_date``."""
    return history.filter(col(SNAPSHOT_DATE) <= as_of_date)


def get_snapshot_sizes(history: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the ``row_count`` of each snapshot."""
    return history.groupBy(*scope, SNAPSHOT_DATE).agg(count("*").alias("row_count"))


def get_latest_sizes(history: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the date and ``row_count`` of each scope's latest snapshot. The count detects late-arriving files."""
    latest = F.max(struct(SNAPSHOT_DATE, "row_count")).alias("_newest")
    return (
        get_snapshot_sizes(history, scope)
        .groupBy(*scope)
        .agg(latest)
        .select(*scope, "_newest.*")
    )


def build_snapshot_calendar(history: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return one row per snapshot with the ``previous_date`` and ``next_date`` within its scope."""
    window = Window.partitionBy(*scope).orderBy(SNAPSHOT_DATE)
    adjacent_dates = {
        "previous_date": lag(SNAPSHOT_DATE).over(window),
        "next_date": lead(SNAPSHOT_DATE).over(window),
    }
    return history.select(*scope, SNAPSHOT_DATE).distinct().withColumns(adjacent_dates)
