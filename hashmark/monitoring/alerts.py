"""Ingestion alerts for truncated snapshots, reject rate spikes and missed runs.

All window functions here run on pre-aggregated counts, with one row per snapshot or per day.
"""

from calendar import MONDAY, TUESDAY
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, lag, lead, lit, weekday, when

from hashmark.functions.expressions import with_column_exprs
from hashmark.operators.curation import QUARANTINE_REASONS, count_rejects
from hashmark.operators.snapshots import SNAPSHOT_DATE
from hashmark.plans.model import open_feeds
from hashmark.plans.silver import PLAYS
from hashmark.runtime import materialize
from hashmark.sources.feeds import FEEDS, SCHEDULED_FEEDS, list_snapshots

MIN_SIZE_PERCENT = 90
MAX_REJECT_RATE = 0.01
MAX_REJECT_GROWTH = 2.0
INGEST_WEEKDAYS = (MONDAY, TUESDAY)


def flag_row_count_drops(
    snapshots: DataFrame, least_percent: float = MIN_SIZE_PERCENT
) -> DataFrame:
    """Flag row count drops between consecutive snapshots. A drop in the latest means silver is already missing rows."""
    window = Window.partitionBy("dataset", "stat_type", "season").orderBy(SNAPSHOT_DATE)
    previous_count = lag("row_count").over(window)
    is_shrunk = (100 * col("row_count") < least_percent * previous_count).eqNullSafe(
        True
    )
    is_newest = lead(SNAPSHOT_DATE).over(window).isNull()
    return snapshots.withColumns(
        {
            "previous_rows": previous_count,
            "is_shrunk": is_shrunk,
            "is_newest": is_newest,
        }
    )


def flag_reject_spikes(
    reject_counts: DataFrame,
    scope: Sequence[str],
    most_rate: float = MAX_REJECT_RATE,
    most_growth: float = MAX_REJECT_GROWTH,
) -> DataFrame:
    """Flag snapshots whose reject rate exceeds ``most_rate``, or ``most_growth`` times the previous snapshot's rate."""
    reject_rates = with_column_exprs(
        reject_counts,
        {"reject_rate": f"({' + '.join(QUARANTINE_REASONS)}) / row_count"},
    )
    rate = col("reject_rate")
    previous_rate = lag(rate).over(Window.partitionBy(*scope).orderBy(SNAPSHOT_DATE))
    is_spike = ((rate > most_rate) | (rate > most_growth * previous_rate)).eqNullSafe(
        True
    )
    return reject_rates.withColumns(
        {"previous_rate": previous_rate, "is_spike": is_spike}
    )


def check_schedule(
    snapshots: DataFrame,
    datasets: Sequence[str],
    weekdays: Sequence[int] = INGEST_WEEKDAYS,
) -> DataFrame:
    """Label each scheduled day and dataset ``landed``, ``empty`` (only others landed) or ``missed`` (none landed)."""
    loads = materialize(
        snapshots.selectExpr(f"{SNAPSHOT_DATE} AS run_date", "dataset", "row_count")
    )
    date_spine = loads.selectExpr(
        "explode(sequence(min(run_date), max(run_date))) AS run_date"
    )
    expected = date_spine.select(
        "run_date",
        explode(lit(list(datasets))).alias("dataset"),
        lit(0).alias("row_count"),
    )
    daily_counts = (
        loads.union(expected)
        .groupBy("run_date", "dataset")
        .agg(F.sum("row_count").alias("row_count"))
    )

    has_landed = col("row_count") > 0
    any_landed = F.max(has_landed).over(Window.partitionBy("run_date"))
    last_load_date = F.max(when(has_landed, col("run_date"))).over(
        Window.partitionBy("dataset").orderBy("run_date")
    )
    status = when(has_landed, "landed").when(any_landed, "empty").otherwise("missed")
    daily_status = daily_counts.withColumns(
        {"status": status, "days_stale": datediff("run_date", last_load_date)}
    )
    return daily_status.filter(weekday("run_date").isin([int(day) for day in weekdays]))


def snapshot_shrink_alert(
    spark: SparkSession, location: str, least_percent: float = MIN_SIZE_PERCENT
) -> DataFrame:
    """Detect truncated snapshots, which would silently remove rows from silver."""
    return flag_row_count_drops(
        list_snapshots(spark, open_feeds(spark, location), FEEDS), least_percent
    )


def quarantine_spike_alert(
    spark: SparkSession,
    location: str,
    most_rate: float = MAX_REJECT_RATE,
    most_growth: float = MAX_REJECT_GROWTH,
) -> DataFrame:
    """Compute the play reject rate for every snapshot, including historical ones, and flag spikes."""
    reject_counts = count_rejects(open_feeds(spark, location)(PLAYS.feed), PLAYS.spec)
    return flag_reject_spikes(reject_counts, PLAYS.spec.scope, most_rate, most_growth)


def missed_run_alert(spark: SparkSession, location: str) -> DataFrame:
    """Distinguish missed runs from sources that delivered no data, for every scheduled ingestion day."""
    return check_schedule(
        list_snapshots(spark, open_feeds(spark, location), SCHEDULED_FEEDS),
        SCHEDULED_FEEDS,
    )
