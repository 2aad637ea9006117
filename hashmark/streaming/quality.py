"""Maintain running data quality counts per snapshot from the raw play stream."""

from pyspark.sql import DataFrame

from hashmark.functions.expressions import to_aliased_columns, sum_exprs
from hashmark.operators.snapshots import SNAPSHOT_DATE
from hashmark.plans.silver import PLAY_TEAM_IDS, PLAY_WARNINGS, WEEK_RULE
from hashmark.sources.inbox import Inbox
from hashmark.sources.revisions import RevisionStore
from hashmark.sources.warehouse import Table, Warehouse
from hashmark.streaming.batches import (
    prepare_checkpoint,
    process_available_batches,
    upsert,
)


def _build_violation_condition(*rule_names: str) -> str:
    return " OR ".join(f"NOT ({PLAY_WARNINGS[name]})" for name in rule_names)


DEFECT_CONDITIONS = {
    "missing_keys": "game_id IS NULL OR play_id IS NULL",
    "bad_weeks": f"({WEEK_RULE['week_in_range']}) IS NOT TRUE",
    "blank_teams": f"'' IN ({', '.join(PLAY_TEAM_IDS)})",
    "bad_timeouts": _build_violation_condition(
        "posteam_timeouts_sane", "defteam_timeouts_sane"
    ),
    "bad_probabilities": _build_violation_condition(
        "home_wp_post_in_range", "away_wp_post_in_range"
    ),
}
COUNTS = {
    "row_count": "count(*)",
    **{name: f"count_if({name})" for name in DEFECT_CONDITIONS},
}
SNAPSHOT_KEYS = ("season", SNAPSHOT_DATE)


def maintain_quality_metrics(inbox: Inbox, warehouse: Warehouse) -> Table:
    """Add each batch's counts to the metrics table and return the table. Late-arriving rows are never dropped."""
    metrics_store = RevisionStore(warehouse.table("live", "quality_metrics"))

    def merge_counts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(updates_df)
            .groupBy(*SNAPSHOT_KEYS)
            .agg(*to_aliased_columns(sum_exprs(COUNTS)))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(
            metrics_store,
            batch_df.groupBy(*SNAPSHOT_KEYS).agg(*to_aliased_columns(COUNTS)),
            batch_id,
            merge_counts,
        )

    checkpoint = prepare_checkpoint(warehouse, "quality_metrics", inbox, metrics_store)
    process_available_batches(
        inbox.stream().select(*SNAPSHOT_KEYS, *to_aliased_columns(DEFECT_CONDITIONS)),
        checkpoint,
        process_batch,
    )
    return metrics_store.table
