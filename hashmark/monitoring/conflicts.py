"""Detect conflicting duplicates of a play. Unlike with exact duplicates, it matters which row deduplication keeps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hashmark.functions.expressions import differing_fields, to_aliased_columns
from hashmark.operators.curation import TableSpec, get_current_rows
from hashmark.operators.dedupe import find_discarded_duplicates
from hashmark.plans.model import open_feeds
from hashmark.plans.silver import PLAYS


def count_conflicts(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Count discarded duplicates that differ from the retained row, and their ``keys``, per snapshot scope and column.

    ``losing_copies`` holds the duplicate count. Exact duplicates are counted under a null ``column_name``.
    """
    snapshot = get_current_rows(history, spec).filter(spec.has_key)
    diff_expr = f"explode_outer({differing_fields('loser', 'winner', snapshot.columns)}) AS column_name"
    conflicts = find_discarded_duplicates(snapshot, spec.cast_keys).selectExpr(
        "*", diff_expr
    )
    scope_cols = [col("loser")[name].alias(name) for name in spec.scope]
    agg_exprs = {"losing_copies": "sum(copies)", "keys": "count(DISTINCT key)"}
    return conflicts.groupBy(*scope_cols, "column_name").agg(
        *to_aliased_columns(agg_exprs)
    )


def duplicate_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Report the columns in which quarantined duplicate plays differ from the retained row, per season."""
    return count_conflicts(open_feeds(spark, location)(PLAYS.feed), PLAYS.spec)
