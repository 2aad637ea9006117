"""Maintain a game results table from streaming schedule snapshots, regardless of arrival order."""

from pyspark.sql import DataFrame

from hashmark.functions.expressions import to_aliased_columns
from hashmark.sources.inbox import Inbox
from hashmark.sources.revisions import RevisionStore
from hashmark.sources.warehouse import Table, Warehouse
from hashmark.streaming.batches import (
    prepare_checkpoint,
    process_available_batches,
    upsert,
)

NUM_BUCKETS = 16
IS_FINAL = "home_score IS NOT NULL AND away_score IS NOT NULL"
# Game state derived from one schedule row. The minimum ``result`` is the latest, with ties broken by lowest score.
GAME_STATE_COLUMNS = {
    "first_seen": "ingest_date",
    "last_seen": "ingest_date",
    "first_final": f"if({IS_FINAL}, ingest_date, NULL)",
    "result": f"if({IS_FINAL}, struct(-unix_date(ingest_date) AS age, home_score, away_score), NULL)",
    "score": f"if({IS_FINAL}, struct(home_score, away_score), NULL)",
}
# These aggregates are order-independent and idempotent. ``scores`` is bounded by the number of distinct scorelines.
MERGE_AGGREGATES = {
    "first_seen": "min(first_seen)",
    "last_seen": "max(last_seen)",
    "first_final": "min(first_final)",
    "result": "min(result)",
    "scores": "collect_set(score)",
}


def maintain_game_results(
    inbox: Inbox, warehouse: Warehouse, buckets: int = NUM_BUCKETS
) -> Table:
    """Upsert each batch of schedules into a table with one row per game ever seen, and return that table.

    Games are hash-partitioned into ``buckets``, and a batch rewrites only the buckets containing its games.
    The bucket count is fixed when the table is created.
    """
    results_store = RevisionStore(warehouse.table("live", "game_results"), "bucket")
    checkpoint = prepare_checkpoint(warehouse, "game_results", inbox, results_store)
    buckets = results_store.table.note("buckets", buckets)
    results_store.table.set_note("buckets", buckets)

    def merge_results(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return _aggregate_by_game(
            existing_df.unionByName(updates_df).selectExpr(
                "*", "explode_outer(scores) AS score"
            )
        )

    columns = to_aliased_columns(
        {**GAME_STATE_COLUMNS, "bucket": f"pmod(hash(game_id), {buckets:d})"}
    )
    game_states_df = (
        inbox.stream().filter("game_id IS NOT NULL").select("game_id", *columns)
    )
    process_available_batches(
        game_states_df,
        checkpoint,
        lambda batch_df, batch_id: upsert(
            results_store, _aggregate_by_game(batch_df), batch_id, merge_results
        ),
    )
    return results_store.table


def _aggregate_by_game(game_states_df: DataFrame) -> DataFrame:
    return game_states_df.groupBy("bucket", "game_id").agg(
        *to_aliased_columns(MERGE_AGGREGATES)
    )


def summarize_game_results(games_df: DataFrame) -> DataFrame:
    """Return each game's first-seen, last-seen and first-final dates, latest score and number of distinct scores."""
    score_exprs = [
        "result.home_score",
        "result.away_score",
        "bigint(size(scores)) AS score_versions",
    ]
    return games_df.selectExpr(
        "game_id", "first_seen", "last_seen", "first_final", *score_exprs
    )
