"""Track the snapshots in which each play appears, to detect late-arriving and deleted plays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode

from hashmark.operators.columns import cast_sql
from hashmark.operators.lookups import (
    lookup,
    with_group_totals,
    materialize_for_broadcast,
)
from hashmark.operators.snapshots import SNAPSHOT_DATE
from hashmark.plans.silver import PLAYS
from hashmark.sources.inbox import Inbox
from hashmark.sources.revisions import RevisionStore
from hashmark.sources.warehouse import Table, Warehouse
from hashmark.streaming.batches import (
    prepare_checkpoint,
    process_available_batches,
    upsert,
)

KEYS = ("season", *PLAYS.spec.keys)


def maintain_play_register(inbox: Inbox, warehouse: Warehouse) -> Table:
    """Upsert each micro-batch of plays into the register, rewriting only affected seasons, and return the table.

    Snapshot dates are deduplicated per play, however often it appears in a snapshot. Rows without a valid
    key share one entry per season, since they still show that a snapshot was taken.
    """
    revision_store = RevisionStore(warehouse.table("live", "play_register"), "season")

    def merge_dates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        play_dates_df = existing_df.unionByName(updates_df).select(
            *KEYS, explode("dates").alias("date")
        )
        return play_dates_df.groupBy(*KEYS).agg(collect_set("date").alias("dates"))

    spec = PLAYS.spec
    key_exprs = [
        f"if({spec.has_key}, {cast_sql(name, spec.casts)}, NULL) AS {name}"
        for name in spec.keys
    ]
    stream_df = inbox.stream().selectExpr(
        "season", *key_exprs, f"array({SNAPSHOT_DATE}) AS dates"
    )
    checkpoint = prepare_checkpoint(warehouse, "play_register", inbox, revision_store)
    process_available_batches(
        stream_df,
        checkpoint,
        lambda df, batch_id: upsert(revision_store, df, batch_id, merge_dates),
    )
    return revision_store.table


def summarize_play_arrivals(register_df: DataFrame) -> DataFrame:
    """Summarize when each play was seen, flagging deletions and plays that arrived after others in the same game."""
    summary_df = register_df.selectExpr(
        *KEYS,
        "array_min(dates) AS first_seen",
        "array_max(dates) AS last_seen",
        "bigint(size(dates)) AS snapshots",
    )
    with_season_df = with_group_totals(
        summary_df, ["season"], {"season_last_seen": "max(last_seen)"}
    )
    games_df = summary_df.groupBy("season", "game_id").agg(
        F.min("first_seen").alias("game_first_seen")
    )
    plays_df = lookup(
        with_season_df,
        materialize_for_broadcast(games_df),
        ["season", "game_id"],
        "inner",
    )
    flag_exprs = [
        "first_seen > game_first_seen AS is_late",
        "last_seen < season_last_seen AS is_deleted",
    ]
    return plays_df.selectExpr(*summary_df.columns, *flag_exprs)
