"""Land the latest source data as dated raw snapshots and report each dataset's status.

Each dataset gets the first status that applies:

``failed``     its name or the season list is invalid, or fetching it raised an error
``skipped``    it covers none of the requested seasons
``empty``      it was fetched but had no rows; worth checking, but often just a week without data
``completed``  rows were written
"""

import logging
from calendar import MONDAY
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, max_by, zeroifnull

from hashmark.operators.columns import require_columns
from hashmark.operators.drift import LINEAGE_COLUMNS
from hashmark.operators.lookups import lookup
from hashmark.operators.snapshots import SNAPSHOT_DATE, get_latest_snapshot
from hashmark.plans.model import open_feeds
from hashmark.runtime import literal_table, map_concurrently, scratch_folder
from hashmark.sources.feeds import (
    FEEDS,
    SCHEDULED_FEEDS,
    Feed,
    FeedReader,
    list_snapshots,
)
from hashmark.sources.raw import RawStore

log = logging.getLogger(__name__)

SELECT_ALL = "all"
RUN_DATE = date(2026, 10, 19)


class SnapshotRequest(NamedTuple):
    """A single snapshot to fetch from a source."""

    stat_type: str | None
    season: int | None


class LandingResult(NamedTuple):
    """The result of landing one dataset. Each snapshot fetch counts as one attempt."""

    dataset: str
    status: str
    attempts: int = 0
    row_count: int = 0


class LandingError(RuntimeError):
    """Raised when any dataset fails. The others still land, and ``outcomes`` holds every dataset's result."""

    def __init__(self, outcomes: Sequence[LandingResult]) -> None:
        failed_datasets = ", ".join(
            outcome.dataset for outcome in outcomes if outcome.status == "failed"
        )
        super().__init__(f"could not land {failed_datasets}")
        self.outcomes = outcomes


@dataclass(frozen=True)
class LandingRequest:
    """The datasets and seasons to land. Each field is a comma-separated list or ``all``.

    If empty, ``datasets`` defaults to the scheduled feeds and ``seasons`` to each dataset's latest season.
    """

    datasets: str = ""
    seasons: str = ""

    def dataset_names(self) -> list[str]:
        """Return the deduplicated dataset names, including unknown ones."""
        presets = {"": SCHEDULED_FEEDS, SELECT_ALL: list(FEEDS)}
        return presets.get(
            self.datasets.strip().lower(), _parse_comma_list(self.datasets)
        )

    def pulls(self, dataset: str, current_season: int) -> list[SnapshotRequest]:
        """Return the requested snapshots that a dataset covers. Raise ``ValueError`` for an invalid request."""
        if dataset not in FEEDS:
            raise ValueError(f"unknown dataset {dataset!r}")
        feed = FEEDS[dataset]
        seasons = (
            self._seasons(feed.coverage(current_season)) if feed.is_seasonal else [None]
        )
        return [
            SnapshotRequest(stat_type, season)
            for stat_type in feed.tables.values()
            for season in seasons
        ]

    def _seasons(self, available_seasons: range) -> Sequence[int]:
        presets = {"": available_seasons[-1:], SELECT_ALL: available_seasons}
        text = self.seasons.strip().lower()
        if text in presets:
            return presets[text]
        requested_seasons = {int(entry) for entry in _parse_comma_list(text)}
        if not requested_seasons:
            raise ValueError(f"no season in {self.seasons!r}")
        return sorted(requested_seasons.intersection(available_seasons))


def _parse_comma_list(text: str) -> list[str]:
    return list(dict.fromkeys(filter(None, map(str.strip, text.split(",")))))


def today_utc() -> date:
    """Return today's date in UTC, so snapshot dates do not depend on the host time zone."""
    return datetime.now(UTC).date()


def get_season_for_date(day: date) -> int:
    """Return the latest season started by ``day``. Seasons start on the Thursday after September's first Monday."""
    september_first = date(day.year, 9, 1)
    season_start = september_first + timedelta(
        days=(MONDAY - september_first.weekday()) % 7 + 3
    )
    return day.year if day >= season_start else day.year - 1


def land_snapshots(
    source: FeedReader,
    raw_store: RawStore,
    request: LandingRequest = LandingRequest(),
    run_date: date | None = None,
    current_season: int | None = None,
) -> list[LandingResult]:
    """Write the latest snapshots from ``source`` under ``run_date``, which defaults to today in UTC.

    Datasets land concurrently and independently. If any fails, ``LandingError`` is raised after the
    others finish. Rerunning for the same date overwrites that date's snapshots.
    """
    run_date = run_date or today_utc()
    current_season = current_season or get_season_for_date(run_date)

    def land_dataset(name: str) -> LandingResult:
        try:
            snapshot_requests = request.pulls(name, current_season)
            if not snapshot_requests:
                log.info("%s covers none of the requested seasons", name)
                return LandingResult(name, "skipped")
            df = _select_requested_snapshots(
                source(name), FEEDS[name], snapshot_requests
            ).withColumn(SNAPSHOT_DATE, lit(run_date))
            row_count = raw_store.write(FEEDS[name], df)
        except Exception:
            log.exception("%s failed to land", name)
            return LandingResult(name, "failed")
        if not row_count:
            log.warning(
                "empty dataset: %s had no rows in %d pulls",
                name,
                len(snapshot_requests),
            )
        return LandingResult(
            name,
            "completed" if row_count else "empty",
            len(snapshot_requests),
            row_count,
        )

    results = map_concurrently(raw_store.spark, land_dataset, request.dataset_names())
    if any(result.status == "failed" for result in results):
        raise LandingError(results)
    return results


def _select_requested_snapshots(
    source_df: DataFrame, feed: Feed, snapshot_requests: Sequence[SnapshotRequest]
) -> DataFrame:
    """Filter to the requested snapshots, keeping only the latest version if the source is versioned."""
    for column in feed.scope:
        source_df = source_df.filter(
            col(column).isin(
                sorted({getattr(request, column) for request in snapshot_requests})
            )
        )
    return get_latest_snapshot(_as_snapshot_history(source_df), feed.scope).drop(
        *LINEAGE_COLUMNS
    )


def _as_snapshot_history(source_df: DataFrame) -> DataFrame:
    """Add a snapshot date column if missing, treating an unversioned source as a single snapshot dated today."""
    return (
        source_df
        if SNAPSHOT_DATE in source_df.columns
        else source_df.withColumn(SNAPSHOT_DATE, lit(today_utc()))
    )


def dry_run_landing(
    spark: SparkSession,
    source: FeedReader,
    requests: Sequence[LandingRequest],
    current_season: int,
) -> DataFrame:
    """Return the expected result of each landing request without writing anything. Request IDs start at 1."""

    def plan_attempts(request: LandingRequest, dataset: str) -> list[tuple]:
        """Return one row per snapshot to fetch, or a single ``skipped`` or ``failed`` row if there are none."""
        try:
            snapshot_requests = request.pulls(dataset, current_season)
            if not snapshot_requests:
                return [(None, None, "skipped")]
            require_columns(source(dataset), FEEDS[dataset].scope)
        except (ValueError, FileNotFoundError):
            return [(None, None, "failed")]
        return [(*snapshot_request, None) for snapshot_request in snapshot_requests]

    planned_attempts = [
        (request_id, dataset, *attempt)
        for request_id, request in enumerate(requests, start=1)
        for dataset in request.dataset_names()
        for attempt in plan_attempts(request, dataset)
    ]
    datasets_to_fetch = sorted(
        {dataset for _, dataset, _, _, status in planned_attempts if status is None}
    )
    join_keys = ["dataset", "stat_type", "season"]
    snapshots_df = list_snapshots(
        spark, lambda name: _as_snapshot_history(source(name)), datasets_to_fetch
    )
    latest_counts_df = snapshots_df.groupBy(join_keys).agg(
        max_by("row_count", SNAPSHOT_DATE).alias("size")
    )
    schema = (
        "request_id int, dataset string, stat_type string, season int, unpulled string"
    )
    attempts_df = lookup(
        literal_table(spark, planned_attempts, schema),
        latest_counts_df,
        join_keys,
        nulls_match=True,
    )
    totals_df = attempts_df.groupBy("request_id", "dataset", "unpulled").agg(
        count_if(isnull("unpulled")).cast("int").alias("attempts"),
        zeroifnull(F.sum("size")).alias("row_count"),
    )
    status_expr = (
        "coalesce(unpulled, if(row_count = 0, 'empty', 'completed')) AS status"
    )
    return totals_df.selectExpr(
        "request_id", "dataset", status_expr, "attempts", "row_count"
    )


def _land_to_temp_dir(
    spark: SparkSession, location: str, request: LandingRequest, run_date: date
) -> DataFrame:
    raw_store = RawStore(spark, scratch_folder(spark, "lake"))
    land_snapshots(open_feeds(spark, location), raw_store, request, run_date)
    return raw_store.inventory()


def scheduled_landing(
    spark: SparkSession, location: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Land the current season of every scheduled dataset, and list the folders written."""
    return _land_to_temp_dir(spark, location, LandingRequest(), run_date)


def history_backfill(
    spark: SparkSession, location: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill all available seasons of every dataset, and list the folders written."""
    return _land_to_temp_dir(
        spark, location, LandingRequest(SELECT_ALL, SELECT_ALL), run_date
    )


# A scheduled run, a historical season, an explicit selection, a full backfill, and a season list with no entries.
SAMPLE_REQUESTS = (
    LandingRequest(),
    LandingRequest("ALL", "2010"),
    LandingRequest("pbp, participation, injuries", "1998, 2022, 2026"),
    LandingRequest("all", "all"),
    LandingRequest("teams,schedules", ","),
)


def landing_audit(
    spark: SparkSession,
    location: str,
    requests: Sequence[LandingRequest] = SAMPLE_REQUESTS,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Dry-run each landing request and report each dataset as completed, empty, skipped or failed."""
    return dry_run_landing(
        spark, open_feeds(spark, location), requests, get_season_for_date(run_date)
    )
