"""CLI command handlers. Parameters match the CLI options, and a returned DataFrame is the command's output."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hashmark.catalog import run_query
from hashmark.jobs import landing
from hashmark.jobs.gold import refresh_gold, summarize_gold
from hashmark.jobs.history import update_player_history
from hashmark.jobs.incremental import update_gold
from hashmark.jobs.publishing import register_tables
from hashmark.jobs.refresh import rebuild_bronze, refresh_warehouse, get_run_log_table
from hashmark.jobs.silver import reconcile_row_counts, refresh_silver
from hashmark.jobs.weekly import run_weekly, write_reports
from hashmark.monitoring.reconciliation import reconcile_published
from hashmark.operators.quadrants import Axes, Labels
from hashmark.plans.model import model_as_of, open_feeds, open_model
from hashmark.plans.silver import TABLES
from hashmark.reports import adhoc
from hashmark.runtime import literal_table
from hashmark.sources.feeds import PBP, PLAYERS, SCHEDULES, TEAMS, open_archive
from hashmark.sources.raw import RawStore
from hashmark.sources.warehouse import Warehouse
from hashmark.streaming import bronze
from hashmark.streaming.arrivals import maintain_play_register
from hashmark.streaming.plays import maintain_silver_plays, maintain_team_efficiency
from hashmark.streaming.quality import maintain_quality_metrics
from hashmark.streaming.results import maintain_game_results

log = logging.getLogger(__name__)

# Stream name -> (job function, bronze feed read as a stream, feeds read in full as static inputs).
STREAMS = {
    "silver_plays": (maintain_silver_plays, PBP, [TEAMS]),
    "team_efficiency": (maintain_team_efficiency, PBP, [TEAMS]),
    "quality_metrics": (maintain_quality_metrics, PBP, []),
    "play_register": (maintain_play_register, PBP, []),
    "game_results": (maintain_game_results, SCHEDULES, []),
}


def land(
    spark: SparkSession,
    source: str,
    target: str,
    prefix: str,
    datasets: str,
    seasons: str,
    run_date: date,
    current_season: int | None,
    dry_run: bool,
) -> DataFrame:
    """Write the latest source data as dated raw snapshots."""
    feeds = open_archive(spark, source)
    request = landing.LandingRequest(datasets, seasons)
    if dry_run:
        return landing.dry_run_landing(
            spark,
            feeds,
            [request],
            current_season or landing.get_season_for_date(run_date),
        ).drop("request_id")
    results = landing.land_snapshots(
        feeds, RawStore(spark, target, prefix), request, run_date, current_season
    )
    return literal_table(
        spark, results, "dataset string, status string, attempts int, row_count long"
    )


def ingest(spark: SparkSession, target: str, prefix: str, warehouse: str) -> None:
    """Append newly landed snapshots to bronze."""
    bronze.ingest(RawStore(spark, target, prefix), Warehouse(spark, warehouse))


def rebuild(
    spark: SparkSession, target: str, prefix: str, warehouse: str, tables: Sequence[str]
) -> None:
    """Rebuild bronze tables from their current raw files, including those already ingested."""
    rebuild_bronze(RawStore(spark, target, prefix), Warehouse(spark, warehouse), tables)


def silver(
    spark: SparkSession, warehouse: str, source: str | None, tables: Sequence[str]
) -> DataFrame:
    """Overwrite silver tables and their quarantine tables, then reconcile row counts."""
    feeds = open_feeds(spark, source or warehouse)
    store = Warehouse(spark, warehouse)
    selected_tables = [table for name, table in TABLES.items() if name in tables]
    refresh_silver(feeds, store, selected_tables)
    return reconcile_row_counts(feeds, store, selected_tables)


def gold(
    spark: SparkSession,
    warehouse: str,
    source: str | None,
    seasons: Sequence[int] | None,
) -> DataFrame:
    """Rebuild the gold star schema."""
    store = Warehouse(spark, warehouse)
    refresh_gold(open_model(spark, source or warehouse), store, seasons)
    return summarize_gold(store)


def refresh(
    spark: SparkSession,
    target: str,
    prefix: str,
    warehouse: str,
    seasons: Sequence[int] | None,
    tables: Sequence[str],
) -> DataFrame:
    """Ingest new raw snapshots into bronze, then refresh silver and gold."""
    store = Warehouse(spark, warehouse)
    selected_tables = [table for name, table in TABLES.items() if name in tables]
    run_number = refresh_warehouse(
        RawStore(spark, target, prefix), store, seasons, selected_tables
    )
    return get_run_log_table(store).read().filter(f"run_number = {run_number}")


def update(spark: SparkSession, warehouse: str, source: str | None) -> None:
    """Incrementally update gold and the player history, rewriting plays only for changed seasons."""
    feeds = open_feeds(spark, source or warehouse)
    store = Warehouse(spark, warehouse)
    rewritten_seasons = update_gold(feeds, store)
    update_player_history(feeds(PLAYERS.name), store)
    log.info(
        "rewrote the plays of %s and the player totals of %s",
        *map(sorted, rewritten_seasons),
    )


def stream(spark: SparkSession, name: str, warehouse: str) -> None:
    """Update a streaming table with the bronze data ingested since its last run."""
    store = Warehouse(spark, warehouse)
    run_job, streaming_feed, static_feeds = STREAMS[name]
    table = run_job(
        store.inbox(streaming_feed.name),
        *(store.feed(feed.name) for feed in static_feeds),
        store,
    )
    log.info("%s is up to date", table.path)


def weekly(
    spark: SparkSession,
    warehouse: str,
    source: str | None,
    season: int,
    report: str | None,
    cutoffs: Sequence[tuple[str, str]],
    no_refresh: bool,
) -> DataFrame:
    """Refresh silver and gold, then write the chart data for one season."""
    store = Warehouse(spark, warehouse)
    min_plays_by_pool = {pool: float(plays) for pool, plays in cutoffs}
    if no_refresh:
        return write_reports(
            open_model(spark, source or warehouse),
            store,
            season,
            min_plays_by_pool,
            report,
        )
    return run_weekly(
        open_feeds(spark, source or warehouse), store, season, min_plays_by_pool, report
    )


def publish(spark: SparkSession, warehouse: str, database_prefix: str) -> None:
    """Register the stored tables in the session catalog so other applications can query them."""
    log.info(
        "registered %s",
        ", ".join(register_tables(Warehouse(spark, warehouse), database_prefix)),
    )


def query(
    spark: SparkSession, name: str, location: str, parameters: Sequence[tuple[str, str]]
) -> DataFrame:
    """Run one of the named queries."""
    return run_query(spark, name, location, dict(parameters))


def sql(
    spark: SparkSession,
    location: str,
    text: str,
    parameters: Sequence[tuple[str, str]],
    as_of: date | None,
) -> DataFrame:
    """Run a SQL query against the warehouse tables."""
    if as_of:
        return adhoc.run_sql(
            model_as_of(spark, location, as_of), text, dict(parameters)
        )
    return adhoc.warehouse_sql(spark, location, text, dict(parameters))


def scatter(
    spark: SparkSession,
    location: str,
    text: str,
    parameters: Sequence[tuple[str, str]],
    as_of: date | None,
    x: str,
    y: str,
    invert_x: bool,
    invert_y: bool,
    labels: Sequence[str],
    volume: str | None,
    ties: Sequence[str],
) -> DataFrame:
    """Assign each row of a SQL query result to a quadrant relative to the x and y means."""
    axes = Axes(x, y, Labels(*labels), invert_x, invert_y)
    return adhoc.build_scatter(
        sql(spark, location, text, parameters, as_of), axes, volume, ties
    )


def reconcile(spark: SparkSession, location: str, published: str) -> DataFrame:
    """Compare player totals with a Parquet table of a source's published statistics."""
    return reconcile_published(
        open_model(spark, location).player_roles, spark.read.parquet(published)
    )
