"""Deterministic deduplication: keep one row per key, regardless of input order and partitioning.

Keys are SQL expressions. The *least row* of a key is the one that sorts first when whole rows are compared
column by column: nulls first, NaN last, strings by code point.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from hashmark.operators.lookups import lookup, materialize_for_broadcast
from hashmark.operators.sequences import order_within_groups
from hashmark.runtime import fits_broadcast, materialize, sorting_tasks


def keep_first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each key in the given SQL ordering.

    Spark also applies the rank-one filter before the shuffle, so each task emits at most one row per
    key regardless of how many duplicates it holds.
    """
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}) AS _place"
    return rows.selectExpr("*", row_number_sql).filter("_place = 1").drop("_place")


def least_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts first."""
    packed_df, key_columns = _pack_rows(rows, keys)
    return keep_first_per_key(packed_df, key_columns, ["_row"]).select("_row.*")


def least_bulky_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate large rows like ``least_rows``, sorting only after the shuffle, in as many tasks as needed.

    Rows per key are counted eagerly. If a key has too many duplicates for one task, rows are ranked in blocks.
    """
    packed_df, key_columns = _pack_rows(rows, keys)
    key_counts = rows.groupBy(expr(_fingerprint(keys))).count()
    row_count, max_rows_per_key = key_counts.selectExpr(
        "zeroifnull(sum(count))", "zeroifnull(max(count))"
    ).first()
    if sorting_tasks(packed_df, max_rows_per_key) > 1:
        return rank_duplicates(rows, keys, "_place").filter("_place = 1").drop("_place")
    num_partitions = max(
        sorting_tasks(packed_df, row_count),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return keep_first_per_key(
        packed_df.repartition(num_partitions, *key_columns), key_columns, ["_row"]
    ).select("_row.*")


def rank_duplicates(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each key from 1 in whole-row sort order. Null keys are treated as equal."""
    packed_df, key_columns = _pack_rows(rows, keys)
    return (
        order_within_groups(packed_df, key_columns, ["_row"])
        .numbered(name)
        .rows.select("_row.*", name)
    )


def find_discarded_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct discarded row (``loser``) with its ``key``, discarded ``copies`` and kept row (``winner``)."""
    suspect_keys = find_suspect_keys(rows, keys)
    packed_df, key_columns = _pack_rows(
        (
            filter_to_keys(rows, keys, suspect_keys)
            if fits_broadcast(suspect_keys)
            else rows
        ),
        keys,
    )
    row_counts = materialize(
        packed_df.groupBy(struct(*key_columns).alias("key"), "_row").count()
    )
    deduped_df = materialize_for_broadcast(
        keep_first_per_key(row_counts, ["key"], ["_row"]).selectExpr(
            "key", "_row AS winner"
        )
    )
    copies_sql = "count - int(_row = winner) AS copies"
    return (
        lookup(row_counts, deduped_df, ["key"])
        .selectExpr("key", "_row AS loser", "winner", copies_sql)
        .filter("copies > 0")
    )


def find_suspect_keys(
    rows: DataFrame, keys: Sequence[str], is_flawed: str = "false"
) -> DataFrame:
    """Eagerly find keys with duplicates or a row matching ``is_flawed``, reading only the required columns.

    Keys are returned as 64-bit hashes, so a collision may very rarely produce a false positive.
    """
    by_key = rows.groupBy(expr(f"{_fingerprint(keys)} AS _fingerprint"))
    flagged_df = by_key.agg(
        expr(f"count(*) > 1 OR bool_or({is_flawed}) AS _is_contested")
    )
    return materialize(flagged_df.filter("_is_contested").select("_fingerprint"))


def filter_to_keys(
    rows: DataFrame, keys: Sequence[str], suspect_keys: DataFrame
) -> DataFrame:
    """Keep the rows whose key hash is in ``suspect_keys``, as returned by ``find_suspect_keys``."""
    return rows.join(
        suspect_keys, expr(f"{_fingerprint(keys)} = _fingerprint"), "left_semi"
    )


def exclude_keys(
    rows: DataFrame, keys: Sequence[str], suspect_keys: DataFrame
) -> DataFrame:
    """Drop the rows whose key hash is in ``suspect_keys``; the complement of ``filter_to_keys``."""
    return rows.join(
        suspect_keys, expr(f"{_fingerprint(keys)} = _fingerprint"), "left_anti"
    )


def _fingerprint(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _pack_rows(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Pack each row into a ``_row`` struct alongside its keys. Return the DataFrame and the key column names."""
    aliases = {f"_key_{index}": key for index, key in enumerate(keys)}
    packed_df = rows.selectExpr(
        *(f"{key} AS {alias}" for alias, key in aliases.items()), "struct(*) AS _row"
    )
    return packed_df, list(aliases)
