"""End-to-end refresh from raw files through bronze and silver to gold."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hashmark.jobs.gold import refresh_gold
from hashmark.jobs.incremental import clear_snapshot_state
from hashmark.jobs.silver import refresh_silver, include_stored_tables
from hashmark.plans.freshness import SOURCES_KEY
from hashmark.plans.model import GOLD_TABLES
from hashmark.plans.silver import CORE_TABLES, TABLES, SilverTable, get_stored_names
from hashmark.runtime import literal_table, map_concurrently
from hashmark.sources.feeds import BRONZE_TABLES, FEEDS, PBP
from hashmark.sources.raw import RawStore
from hashmark.sources.warehouse import Table, Warehouse
from hashmark.streaming.bronze import ingest, rebuild


def get_run_log_table(warehouse: Warehouse) -> Table:
    """Return the audit table that logs each table's row count after every completed run."""
    return warehouse.table("audit", "runs")


def refresh_warehouse(
    raw_store: RawStore,
    warehouse: Warehouse,
    seasons: Collection[int] | None = None,
    silver_tables: Sequence[SilverTable] = CORE_TABLES,
) -> int:
    """Ingest new snapshots into bronze, then rebuild silver from stored bronze and gold from stored silver.

    Previously stored silver tables are also refreshed. A failed stage raises before the next one
    starts. Every stage is idempotent, so rerun the job to recover from a failure.
    Returns the run number recorded in the run log (see ``get_run_log_table``).
    """
    run_number = warehouse.start_run()
    silver_tables = include_stored_tables(warehouse, silver_tables)
    ingest(raw_store, warehouse, run_number)
    refresh_gold(
        refresh_silver(warehouse.feed, warehouse, silver_tables, run_number),
        warehouse,
        seasons,
    )

    tables_by_layer = {
        "bronze": BRONZE_TABLES,
        "silver": get_stored_names(silver_tables),
        "gold": GOLD_TABLES,
    }
    counts_df = _count_rows(
        warehouse,
        [(layer, name) for layer, names in tables_by_layer.items() for name in names],
    )
    get_run_log_table(warehouse).replace_partitions(
        counts_df.select(lit(run_number).alias("run_number"), "*"), ["run_number"]
    )
    return run_number


def rebuild_bronze(
    raw_store: RawStore, warehouse: Warehouse, table_names: Collection[str]
) -> None:
    """Mark downstream tables as stale, then rebuild the given bronze tables.

    Explicit invalidation is needed because a rebuilt snapshot may have the same date and row count as the old one.
    """
    affected_feeds = {
        feed.name for feed in FEEDS.values() if feed.tables.keys() & table_names
    }
    for table in warehouse.stored("silver", TABLES).values():
        if affected_feeds.intersection(table.note(SOURCES_KEY) or ()):
            table.set_note(SOURCES_KEY, None)
    if PBP.name in affected_feeds:
        clear_snapshot_state(warehouse)
    rebuild(raw_store, warehouse, table_names)


def _count_rows(warehouse: Warehouse, tables: Sequence[tuple[str, str]]) -> DataFrame:
    """Return the ``row_count`` of each (layer, name) table, or 0 if it is empty or does not exist."""

    def map_rows_to_ones(table: tuple[str, str]) -> DataFrame:
        return warehouse.table(*table).read().select(*map(lit, table), lit(1))

    spark = warehouse.spark
    zero_counts_df = literal_table(
        spark,
        [(*table, 0) for table in tables],
        "layer string, table_name string, rows int",
    )
    existing_tables = [table for table in tables if warehouse.table(*table).exists()]
    combined_df = reduce(
        DataFrame.union,
        map_concurrently(spark, map_rows_to_ones, existing_tables),
        zero_counts_df,
    )
    return combined_df.groupBy("layer", "table_name").agg(
        F.sum("rows").alias("row_count")
    )
