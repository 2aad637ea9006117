"""Incrementally maintain tables built from the latest play snapshots.

Snapshots may span micro-batches and arrive out of order, so each batch is first recorded in a small
manifest of received files. Seasons whose latest snapshot gained files are then rebuilt from the received
files, which propagates upstream corrections and deletes. Every run also rebuilds the seasons whose
franchise ids have changed. Other seasons are not rewritten.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from hashmark.functions.expressions import to_aliased_columns
from hashmark.operators.curation import clean_rows, curate
from hashmark.operators.dedupe import rank_duplicates
from hashmark.operators.snapshots import SNAPSHOT_DATE
from hashmark.plans.freshness import SOURCES_KEY, newest_snapshots, get_source_snapshots
from hashmark.plans.seasons import (
    SeasonManifest,
    build_fact_for_seasons,
    collect_seasons,
)
from hashmark.plans.silver import PLAYS, TEAMS, get_stored_names
from hashmark.plans.star import filter_seasons, filter_scrimmage_plays
from hashmark.plans.teams import EXPLODE_SIDES
from hashmark.runtime import materialize, run_concurrently
from hashmark.sources.inbox import INBOX_FILE, Inbox
from hashmark.sources.revisions import RevisionStore
from hashmark.sources.warehouse import Table, Warehouse
from hashmark.streaming.batches import prepare_checkpoint, process_available_batches

RebuildCallback = Callable[[DataFrame, set[int]], None]
"""Callback that takes all plays received so far and a set of seasons, and rewrites those seasons."""

EFFICIENCY_METRICS = {
    "snapshot_date": f"max({SNAPSHOT_DATE})",
    "games": "count(DISTINCT game_id)",
    "plays": "count(*)",
    "epa_per_play": "sum(epa) / count(*)",
    "success_rate": "sum(success) / count(*)",
}


def maintain_silver_plays(
    inbox: Inbox, team_history: DataFrame, warehouse: Warehouse
) -> Table:
    """Update the silver plays and quarantine tables from incoming plays, and return the plays table."""
    plays_store, quarantine_store = (
        RevisionStore(warehouse.table("silver", name), "season")
        for name in get_stored_names([PLAYS])
    )
    teams_df = materialize(clean_rows(team_history, TEAMS.spec))

    def rebuild(received_df: DataFrame, seasons: set[int]) -> None:
        clean_df, rejects_df = curate(filter_seasons(received_df, seasons), PLAYS.spec)
        run_concurrently(
            warehouse.spark,
            lambda: plays_store.table.replace_seasons(
                PLAYS.with_team_ids(clean_df, teams_df), seasons
            ),
            lambda: _replace_rejects(quarantine_store, rejects_df, seasons),
        )

    _stream_season_updates(
        "silver_plays",
        inbox,
        teams_df,
        warehouse,
        rebuild,
        plays_store,
        quarantine_store,
    )
    feeds = {PLAYS.feed: inbox.read(), TEAMS.feed: team_history}
    plays_store.table.set_note(
        SOURCES_KEY, get_source_snapshots(PLAYS, partial(newest_snapshots, feeds.get))
    )
    return plays_store.table


def maintain_team_efficiency(
    inbox: Inbox, team_history: DataFrame, warehouse: Warehouse
) -> Table:
    """Update team efficiency per season and side from incoming plays, and return the table."""
    efficiency_table = warehouse.table("live", "team_efficiency")
    teams_df = materialize(clean_rows(team_history, TEAMS.spec))

    def rebuild(received_df: DataFrame, seasons: set[int]) -> None:
        efficiency_table.replace_seasons(
            compute_team_efficiency(
                build_fact_for_seasons(received_df, teams_df, seasons)
            ),
            seasons,
        )

    _stream_season_updates(
        "team_efficiency",
        inbox,
        teams_df,
        warehouse,
        rebuild,
        RevisionStore(efficiency_table),
    )
    return efficiency_table


def compute_team_efficiency(fact_df: DataFrame) -> DataFrame:
    """Compute EPA per play and success rate by season, season type, side and team, excluding null team ids."""
    sides_df = (
        filter_scrimmage_plays(fact_df)
        .selectExpr("*", f"{EXPLODE_SIDES} AS (side, team_id)")
        .filter("team_id IS NOT NULL")
    )
    return sides_df.groupBy("season", "season_type", "side", "team_id").agg(
        *to_aliased_columns(EFFICIENCY_METRICS)
    )


def _stream_season_updates(
    name: str,
    inbox: Inbox,
    teams_df: DataFrame,
    warehouse: Warehouse,
    rebuild: RebuildCallback,
    *sinks: RevisionStore,
) -> None:
    file_manifest = warehouse.table("manifests", name)
    season_manifest = SeasonManifest(warehouse.table("ledgers", name))

    def refresh_seasons(changed_seasons: set[int]) -> None:
        received_df = inbox.read_files(file_manifest.read()).drop(INBOX_FILE)
        with season_manifest.rebuilding(
            received_df, teams_df, changed_seasons
        ) as seasons:
            rebuild(received_df, seasons)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        file_manifest.replace_partitions(
            batch_df.distinct().withColumn("batch_id", lit(batch_id)), ["batch_id"]
        )
        latest_entries = (
            file_manifest.read()
            .groupBy("season")
            .agg(F.max(struct(SNAPSHOT_DATE, "batch_id")))
            .collect()
        )
        changed_seasons = {
            season for season, entry in latest_entries if entry.batch_id == batch_id
        }
        if changed_seasons or not latest_entries:
            refresh_seasons(changed_seasons)

    checkpoint = prepare_checkpoint(
        warehouse,
        name,
        inbox,
        RevisionStore(file_manifest),
        RevisionStore(season_manifest.table),
        *sinks,
    )
    process_available_batches(
        inbox.stream().select(INBOX_FILE, "season", SNAPSHOT_DATE),
        checkpoint,
        process_batch,
    )
    if stale_seasons := season_manifest.outdated(teams_df):
        refresh_seasons(stale_seasons)


def _replace_rejects(
    quarantine_store: RevisionStore, rejects_df: DataFrame, seasons: set[int]
) -> None:
    """Replace the quarantined rows for ``seasons``, rewriting other seasons only if their duplicate ranks change.

    Rows with a null ``game_id`` can share keys across seasons, so they are re-ranked together.
    """
    quarantine_store.current()
    if not quarantine_store.table.exists():
        quarantine_store.table.replace_seasons(rejects_df, seasons)
        return
    other_seasons_df = quarantine_store.table.read().filter(
        ~col("season").isin(*seasons)
    )
    merged_df = rejects_df.unionByName(other_seasons_df, allowMissingColumns=True)
    null_game_df = rank_duplicates(
        merged_df.filter("game_id IS NULL"), PLAYS.spec.cast_keys, "new_rank"
    )
    affected_seasons = seasons | collect_seasons(
        null_game_df.filter("new_rank != key_rank")
    )
    reranked_df = null_game_df.withColumn("key_rank", col("new_rank")).drop("new_rank")
    quarantine_store.commit(
        filter_seasons(
            merged_df.filter("game_id IS NOT NULL").union(reranked_df), affected_seasons
        ),
        "rejects",
        affected_seasons,
    )
