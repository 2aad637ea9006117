"""Joins against lookup tables that have one row per key and may be of any size.

No dimension is assumed to be small: teams, players and games all grow with the plays. Spark broadcasts
a side only if it is within the session's broadcast threshold, and otherwise shuffles and splits skewed partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from hashmark.functions.expressions import to_aliased_columns, quoted
from hashmark.runtime import fits_broadcast, is_wide, materialize

ALL_PARTITIONS = 2**31 - 1


def enable_skew_join(df: DataFrame) -> DataFrame:
    """Hide a DataFrame's partitioning from the planner so that joins to it can use skew join optimization.

    Adaptive query execution splits skewed partitions only when both sides have their own exchange, which a
    table that was just grouped by the join key would lack. Coalescing without reducing the partition count
    moves no data, but discards the known output partitioning.
    """
    return df.coalesce(ALL_PARTITIONS)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``lookup_df``'s non-key columns to ``df``; ``on`` lists shared join keys or maps left keys to right keys."""
    join_keys = on if isinstance(on, Mapping) else {name: name for name in on}
    aliases = {
        right_key: f"_lookup_{index}"
        for index, right_key in enumerate(join_keys.values())
    }
    operator = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"{quoted(left_key)} {operator} {aliases[right_key]}"
        for left_key, right_key in join_keys.items()
    )
    right_df = enable_skew_join(lookup_df.withColumnsRenamed(aliases))
    return df.join(right_df, expr(condition), how).drop(*aliases.values())


def materialize_for_broadcast(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame if the planner's size estimate rules out a broadcast.

    The planner estimates an aggregate to be as large as its input. Once its actual size is known it can often
    be broadcast, which avoids shuffling the other side on a low-cardinality key.
    """
    return df if fits_broadcast(df) else materialize(df)


def with_group_totals(
    df: DataFrame, by: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Add per-group SQL aggregates to each row, like a window but without collecting a group in one task.

    ``df`` is read twice, so pass a stored or materialized table.
    """
    return lookup(
        df,
        materialize_for_broadcast(df.groupBy(*by).agg(*to_aliased_columns(agg_exprs))),
        by,
        nulls_match=True,
    )


def translate(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    value: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Look up several columns in one table; ``columns`` maps each to the name of its new ``value`` column.

    When the table is too large to broadcast, the distinct combinations of the columns are looked up
    first, so ``df`` is shuffled once rather than once per column. Wide rows then use a shuffle hash join
    to avoid being buffered for a sort.
    """
    # Grouping tells the optimizer that keys are unique, so it can eliminate any join whose value is unused.
    mapping_df = lookup_df.groupBy(key).agg(F.max(value))

    def apply_lookups(source_df: DataFrame) -> DataFrame:
        for column, target in columns.items():
            source_df = lookup(source_df, mapping_df.toDF(key, target), {column: key})
        return source_df

    if len(columns) == 1 or fits_broadcast(mapping_df):
        return apply_lookups(df)
    keyed_df = df.withColumn("_combination", struct(*columns))
    combinations = (
        keyed_df.select("_combination").distinct().select("*", "_combination.*")
    )
    mapped_combinations = apply_lookups(combinations).drop(*columns)
    if is_wide(df):
        mapped_combinations = mapped_combinations.hint("shuffle_hash")
    return lookup(keyed_df, mapped_combinations, ["_combination"]).drop("_combination")
