"""Validate ingested data by reading it back from the raw layer."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from hashmark.functions.expressions import to_aliased_columns
from hashmark.operators.lookups import lookup
from hashmark.operators.snapshots import SNAPSHOT_DATE
from hashmark.sources.feeds import Feed

PLAY_COUNTS = {
    "row_count": "count(*)",
    "missing_play_ids": "count_if(play_id IS NULL)",
    "games": "count(DISTINCT game_id)",
}
COLUMN_TOTALS = {
    "row_count": "count(*)",
    "filled": "count(value)",
    "value_total": "sum(value)",
}


def summarize_play_snapshots(raw_plays: DataFrame) -> DataFrame:
    """Count the rows, null play ids and distinct games in each snapshot."""
    return raw_plays.groupBy("season", SNAPSHOT_DATE).agg(
        *to_aliased_columns(PLAY_COUNTS)
    )


def audit_pinned_columns(
    feed: Feed, source_dfs: Sequence[DataFrame], landed_df: DataFrame
) -> DataFrame:
    """Report the source type, landed type and control totals for each pinned column and season.

    ``source_dfs`` holds the source files, with one DataFrame per distinct schema.
    """

    def unpivot_pinned_columns(df: DataFrame, type_col: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', typeof({name}), double({name})" for name in feed.pinned_types
        )
        stack_expr = f"stack({len(feed.pinned_types)}, {stack_args}) AS (column_name, {type_col}, value)"
        return df.selectExpr("season", stack_expr)

    join_keys = ["column_name", "season"]
    source_types = reduce(
        DataFrame.union,
        (
            unpivot_pinned_columns(source_df, "source_type").drop("value")
            for source_df in source_dfs
        ),
    ).distinct()
    totals = (
        unpivot_pinned_columns(landed_df, "landed_type")
        .groupBy(*join_keys, "landed_type")
        .agg(*to_aliased_columns(COLUMN_TOTALS))
    )
    output_cols = [
        f"'{feed.name}' AS dataset",
        *join_keys,
        "source_type",
        "landed_type",
        *COLUMN_TOTALS,
    ]
    return lookup(source_types, totals, join_keys).selectExpr(*output_cols)
