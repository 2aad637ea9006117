"""Write silver tables and their quarantine tables, and reconcile row counts against the source.

Tables are fully rebuilt from the latest snapshots rather than upserted, because an upsert would never remove a row
that the source has deleted.
"""

from collections.abc import Sequence
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from hashmark.functions.expressions import to_aliased_columns
from hashmark.jobs.quality import record_warnings
from hashmark.operators.curation import (
    QUARANTINE_REASONS,
    CurationResult,
    TableSpec,
    curate,
)
from hashmark.operators.lookups import lookup
from hashmark.operators.snapshots import SNAPSHOT_DATE
from hashmark.plans import silver
from hashmark.plans.freshness import SOURCES_KEY, newest_snapshots, get_source_snapshots
from hashmark.plans.model import Model, open_feeds
from hashmark.plans.silver import SilverTable
from hashmark.runtime import map_concurrently, run_concurrently
from hashmark.sources.feeds import FeedReader, list_snapshots
from hashmark.sources.warehouse import Warehouse, create_scratch_warehouse


def write_curated(
    warehouse: Warehouse,
    name: str,
    curated: CurationResult,
    spec: TableSpec,
    run_id: int,
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite the silver tables ``name`` and ``<name>_quarantine``, and record the run's warnings."""

    def write_clean() -> None:
        table = warehouse.table("silver", name)
        table.replace(curated.clean, partition_by)
        if spec.warnings:
            record_warnings(warehouse, run_id, name, table.read(), spec.warnings)

    quarantine_table = warehouse.table("silver", f"{name}_quarantine")
    run_concurrently(
        warehouse.spark,
        write_clean,
        partial(quarantine_table.replace, curated.quarantine, partition_by),
    )


def include_stored_tables(
    warehouse: Warehouse, tables: Sequence[SilverTable]
) -> list[SilverTable]:
    """Return the given silver tables plus all others in the warehouse, so that a refresh leaves none stale."""
    other_names = silver.TABLES.keys() - {table.name for table in tables}
    return [
        *tables,
        *(
            silver.TABLES[name]
            for name in warehouse.stored("silver", sorted(other_names))
        ),
    ]


def read_curated(warehouse: Warehouse, name: str) -> CurationResult:
    """Read a silver table and its quarantine table."""
    return CurationResult(
        warehouse.table("silver", name).read(),
        warehouse.table("silver", f"{name}_quarantine").read(),
    )


def refresh_table(
    warehouse: Warehouse, name: str, history_df: DataFrame, spec: TableSpec
) -> CurationResult:
    """Curate a snapshot history according to ``spec``, write the result, and read it back."""
    write_curated(
        warehouse, name, curate(history_df, spec), spec, warehouse.start_run()
    )
    return read_curated(warehouse, name)


def refresh_silver(
    feeds: FeedReader,
    warehouse: Warehouse,
    tables: Sequence[SilverTable] = silver.CORE_TABLES,
    run_id: int | None = None,
) -> Model:
    """Rebuild the given silver tables and return a model backed by them.

    The teams table is written first because other tables look up franchise ids in it. Each table's source
    snapshots are recorded in its metadata.
    """
    run_id = run_id or warehouse.start_run()
    model = Model(
        warehouse.spark,
        feeds,
        {table.name: warehouse.table("silver", table.name) for table in tables},
    )
    other_tables = [table for table in tables if table is not silver.TEAMS]

    def curate_feed(table: SilverTable) -> CurationResult:
        return curate(feeds(table.feed), table.spec)

    def refresh_teams() -> DataFrame | None:
        if silver.TEAMS in tables:
            write_curated(
                warehouse,
                silver.TEAMS.name,
                curate_feed(silver.TEAMS),
                silver.TEAMS.spec,
                run_id,
            )
        return model.teams if any(table.team_ids for table in other_tables) else None

    def write_table(table: SilverTable, curated: CurationResult) -> None:
        if table.team_ids:
            curated = curated._replace(
                clean=table.with_team_ids(curated.clean, teams_df)
            )
        write_curated(
            warehouse, table.name, curated, table.spec, run_id, table.partition_by
        )

    def list_sources() -> list[dict[str, list[str]]]:
        get_snapshots = cache(partial(newest_snapshots, feeds))
        return [get_source_snapshots(table, get_snapshots) for table in tables]

    curation_tasks = (partial(curate_feed, table) for table in other_tables)
    sources, teams_df, *results = run_concurrently(
        model.spark, list_sources, refresh_teams, *curation_tasks
    )
    run_concurrently(
        model.spark,
        *(
            partial(write_table, *pair)
            for pair in zip(other_tables, results, strict=True)
        ),
    )
    for table, snapshots in zip(tables, sources, strict=True):
        warehouse.table("silver", table.name).set_note(SOURCES_KEY, snapshots)
    return model


def reconcile_row_counts(
    feeds: FeedReader,
    warehouse: Warehouse,
    tables: Sequence[SilverTable] = silver.CORE_TABLES,
) -> DataFrame:
    """Return the latest snapshot's row count and the clean and quarantined row counts, per table and season.

    Source and target are counted independently, so ``snapshot_rows`` is a check on the sum of the other counts.
    """

    def get_row_outcomes(table: SilverTable) -> DataFrame:
        clean_df, quarantine_df = read_curated(warehouse, table.name)
        columns = [
            f"'{table.feed}' AS dataset",
            "season" if table.spec.scope else "int(NULL) AS season",
        ]
        rejected_df = quarantine_df.selectExpr(*columns, "quarantine_reason")
        return rejected_df.unionByName(
            clean_df.selectExpr(*columns), allowMissingColumns=True
        )

    spark = warehouse.spark
    count_exprs = {"clean_rows": "count_if(quarantine_reason IS NULL)"}
    count_exprs.update(
        {
            reason: f"count_if(quarantine_reason = '{reason}')"
            for reason in QUARANTINE_REASONS
        }
    )
    grouped_outcomes = reduce(
        DataFrame.union, map_concurrently(spark, get_row_outcomes, tables)
    ).groupBy("dataset", "season")

    snapshots_df = list_snapshots(spark, feeds, [table.feed for table in tables])
    latest_df = snapshots_df.groupBy("dataset", "stat_type", "season").agg(
        F.max(SNAPSHOT_DATE).alias(SNAPSHOT_DATE),
        max_by("row_count", SNAPSHOT_DATE).alias("row_count"),
    )
    source_counts_df = latest_df.groupBy("dataset", "season").agg(
        F.max(SNAPSHOT_DATE).alias(SNAPSHOT_DATE),
        F.sum("row_count").alias("snapshot_rows"),
    )
    counts_df = lookup(
        source_counts_df,
        grouped_outcomes.agg(*to_aliased_columns(count_exprs)),
        ["dataset", "season"],
        nulls_match=True,
    ).fillna(0, list(count_exprs))
    table_names_by_feed = {table.feed: table.name for table in tables}
    return counts_df.replace(table_names_by_feed, subset="dataset").withColumnRenamed(
        "dataset", "table_name"
    )


def _refresh_in_temp_warehouse(
    spark: SparkSession, location: str, table: SilverTable
) -> DataFrame:
    model = refresh_silver(
        open_feeds(spark, location), create_scratch_warehouse(spark), [table]
    )
    return getattr(model, table.name)


def _quarantine_in_temp_warehouse(
    spark: SparkSession, location: str, table: SilverTable
) -> DataFrame:
    quarantine_table = create_scratch_warehouse(spark).table(
        "silver", table.quarantine_name
    )
    quarantine_table.replace(
        curate(open_feeds(spark, location)(table.feed), table.spec).quarantine
    )
    return quarantine_table.read()


def silver_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Write the four core tables and their quarantine tables, and reconcile row counts with the latest snapshots."""
    feeds = open_feeds(spark, location)
    warehouse = create_scratch_warehouse(spark)
    refresh_silver(feeds, warehouse)
    return reconcile_row_counts(feeds, warehouse)


def silver_plays(spark: SparkSession, location: str) -> DataFrame:
    """Return one typed, validated row per play from each season's latest snapshot, with franchise ids."""
    return _refresh_in_temp_warehouse(spark, location, silver.PLAYS).select(
        silver.MAIN_CLEAN_PLAY_COLUMNS
    )


def silver_plays_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Return the rejected plays from the latest snapshots, with uncast values and a quarantine reason."""
    rejected_df = _quarantine_in_temp_warehouse(spark, location, silver.PLAYS)
    return rejected_df.select(
        *silver.MAIN_PLAY_COLUMNS, "key_rank", "quarantine_reason"
    )


def silver_games_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Return the rejected games from the latest snapshots, with raw dates and times and a quarantine reason."""
    return _quarantine_in_temp_warehouse(spark, location, silver.GAMES)


def silver_players_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest snapshot's player rows that have no id or were rejected as duplicates."""
    return _quarantine_in_temp_warehouse(spark, location, silver.PLAYERS)


def silver_teams_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest snapshot's team rows that have no abbreviation or were rejected as duplicates."""
    return _quarantine_in_temp_warehouse(spark, location, silver.TEAMS)


def silver_games(spark: SparkSession, location: str) -> DataFrame:
    """Return one validated row per game, played or scheduled, with its kickoff timestamp and franchise ids."""
    return _refresh_in_temp_warehouse(spark, location, silver.GAMES)


def silver_players(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per player in the latest snapshot."""
    return _refresh_in_temp_warehouse(spark, location, silver.PLAYERS)


def silver_teams(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per team abbreviation in the latest snapshot, including retired abbreviations."""
    return _refresh_in_temp_warehouse(spark, location, silver.TEAMS)


def silver_participation(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per play, with sorted and deduplicated lists of the players on the field."""
    return _refresh_in_temp_warehouse(spark, location, silver.PARTICIPATION)


def curate_table(
    spark: SparkSession, location: str, table: SilverTable = silver.TRACKING
) -> DataFrame:
    """Curate a feed using its table spec, and return every current row with its ``key_rank`` and ``verdict``."""
    warehouse = create_scratch_warehouse(spark)
    refresh_silver(open_feeds(spark, location), warehouse, [table])
    clean_df, quarantine_df = read_curated(warehouse, table.name)
    rejected_df = quarantine_df.withColumnRenamed("quarantine_reason", "verdict")
    return clean_df.selectExpr("*", "1 AS key_rank", "'clean' AS verdict").unionByName(
        rejected_df, allowMissingColumns=True
    )
