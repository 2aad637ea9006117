"""SCD Type 2 history of each player's team, position, jersey number and status."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hashmark.operators.changes import merge_scd2_versions
from hashmark.operators.snapshots import SNAPSHOT_DATE
from hashmark.plans.model import open_feeds
from hashmark.sources.feeds import PLAYERS
from hashmark.sources.revisions import RevisionStore
from hashmark.sources.warehouse import Table, Warehouse, create_scratch_warehouse

TRACKED_COLUMNS = ("latest_team", "position", "jersey_number", "status")


def update_player_history(player_snapshots: DataFrame, warehouse: Warehouse) -> Table:
    """Merge unprocessed snapshots into the player history table and return the table.

    Each revision is named after the snapshot dates it covers. A late-arriving snapshot triggers a
    full rebuild, so it must be passed together with all previously applied snapshots.
    """
    table = warehouse.table("gold", "player_history")
    revisions = RevisionStore(table)
    applied_dates = set(map(date.fromisoformat, revisions.current().split()))
    source_dates = {
        row[0] for row in player_snapshots.select(SNAPSHOT_DATE).distinct().collect()
    }
    new_dates = source_dates - applied_dates
    if applied_dates and not new_dates:
        return table

    snapshots_df = player_snapshots.withColumnRenamed("gsis_id", "player_id")
    if applied_dates and min(new_dates) > max(applied_dates):
        history_df = merge_scd2_versions(
            table.read(), snapshots_df, list(new_dates), "player_id", TRACKED_COLUMNS
        )
    elif applied_dates <= source_dates:
        history_df = merge_scd2_versions(
            None, snapshots_df, list(source_dates), "player_id", TRACKED_COLUMNS
        )
    else:
        raise ValueError(
            f"the snapshot of {min(new_dates)} is late; pass all snapshots so that the history can be rebuilt"
        )
    revisions.commit(
        history_df,
        " ".join(day.isoformat() for day in sorted(applied_dates | source_dates)),
    )
    return table


def player_history(spark: SparkSession, location: str) -> DataFrame:
    """Return each player's SCD Type 2 records, with version numbers and effective date ranges."""
    return update_player_history(
        open_feeds(spark, location)(PLAYERS.name), create_scratch_warehouse(spark)
    ).read()
