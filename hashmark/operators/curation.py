"""Split a snapshot history into a clean table and a quarantine table according to a ``TableSpec``.

Only the latest snapshot of each scope is used, and each of its rows ends up in exactly one of the
two tables. A rejected row gets the first reason that applies:

``missing_key``    a key column is null after casting
``duplicate_key``  another row with the same key sorts first, whether or not that row is clean
``failed_rule``    a rule evaluates to false or null on the cast values
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from hashmark.functions.expressions import (
    all_true,
    all_not_null,
    contains_identifier,
    to_aliased_columns,
    quoted,
)
from hashmark.operators.columns import (
    cast_columns,
    cast_sql,
    blanks_to_null,
    require_columns,
)
from hashmark.operators.dedupe import (
    find_suspect_keys,
    exclude_keys,
    least_bulky_rows,
    least_rows,
    filter_to_keys,
    rank_duplicates,
)
from hashmark.operators.drift import LINEAGE_COLUMNS
from hashmark.operators.lookups import ALL_PARTITIONS
from hashmark.operators.snapshots import SNAPSHOT_DATE, get_latest_snapshot
from hashmark.runtime import fits_broadcast, materialize

QUARANTINE_REASONS = ("missing_key", "duplicate_key", "failed_rule")


@dataclass(frozen=True)
class TableSpec:
    """Curation settings for one source. Rules and warnings map a name to a SQL condition.

    keys      the columns that identify a row
    scope     the columns that define what one snapshot covers; empty for full-table snapshots
    blanks    columns in which the empty string means null
    casts     target types by column
    rules     conditions on cast values that a clean row must meet
    warnings  conditions on clean rows whose violations are counted but not rejected
    derive    adds or casts columns of the clean rows, keeping one row per key
    bulky     whether rows are so large that an extra scan of the keys is cheaper than a full shuffle
    """

    keys: Sequence[str]
    scope: Sequence[str] = ()
    blanks: Sequence[str] = ()
    casts: Mapping[str, str] = field(default_factory=dict)
    rules: Mapping[str, str] = field(default_factory=dict)
    warnings: Mapping[str, str] = field(default_factory=dict)
    derive: Callable[[DataFrame], DataFrame] = lambda df: df
    bulky: bool = False

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError("a table needs at least one key column")

    @property
    def cast_keys(self) -> list[str]:
        """SQL expressions for the typed key columns, valid on both raw and cast rows."""
        return [cast_sql(name, self.casts) for name in self.keys]

    @property
    def has_key(self) -> str:
        """SQL predicate that is true when no key column is null after casting."""
        return all_not_null(self.cast_keys)

    @property
    def passes_rules(self) -> str:
        """SQL predicate that is true when a cast row passes every rule."""
        return all_true(self.rules.values())


class CurationResult(NamedTuple):
    """The clean and quarantine tables, which together hold every row of the latest snapshots."""

    clean: DataFrame
    quarantine: DataFrame


def get_current_rows(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest snapshots, uncast, with lineage columns dropped and blanks replaced with null."""
    require_columns(history, [*spec.keys, *spec.scope, SNAPSHOT_DATE])
    return blanks_to_null(
        get_latest_snapshot(history, spec.scope).drop(*LINEAGE_COLUMNS), spec.blanks
    )


def clean_rows(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Return only the clean table, for callers that do not need the rejected rows."""

    def dedupe_and_validate(
        df: DataFrame, dedupe_fn: Callable = least_rows
    ) -> DataFrame:
        return cast_columns(
            dedupe_fn(df.filter(spec.has_key), spec.cast_keys), spec.casts
        ).filter(spec.passes_rules)

    snapshot = get_current_rows(history, spec)
    clean_df, suspect_df = (
        _split_clean_and_suspect(snapshot, spec) if spec.bulky else (None, snapshot)
    )
    if clean_df is None:
        return spec.derive(
            dedupe_and_validate(
                snapshot, least_bulky_rows if spec.bulky else least_rows
            )
        )
    return spec.derive(clean_df.union(materialize(dedupe_and_validate(suspect_df))))


def curate(history: DataFrame, spec: TableSpec) -> CurationResult:
    """Return the clean table and the uncast rejected rows with ``key_rank`` and ``quarantine_reason``.

    Suspect rows are split off once and ranked; all others go straight to the clean table.
    Either way, no row is shuffled more than once.
    """
    clean_df, suspect_df = _split_clean_and_suspect(
        get_current_rows(history, spec), spec
    )
    ranked_df = rank_duplicates(suspect_df, spec.cast_keys, "key_rank")
    ranked_df = (materialize(ranked_df) if clean_df is None else ranked_df).selectExpr(
        "*", "struct(*) AS _evidence"
    )
    reason_sql = f"""
        CASE WHEN NOT ({spec.has_key}) THEN 'missing_key'
             WHEN key_rank > 1 THEN 'duplicate_key'
             WHEN NOT ({spec.passes_rules}) THEN 'failed_rule' END AS quarantine_reason"""
    flagged_df = cast_columns(ranked_df, spec.casts).selectExpr("*", reason_sql)
    accepted_df = flagged_df.filter("quarantine_reason IS NULL").drop(
        "key_rank", "_evidence", "quarantine_reason"
    )
    rejected_df = flagged_df.filter("quarantine_reason IS NOT NULL").select(
        "_evidence.*", "quarantine_reason"
    )
    return CurationResult(
        spec.derive(accepted_df if clean_df is None else clean_df.union(accepted_df)),
        rejected_df,
    )


def count_rejects(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Validate each snapshot independently and return its ``row_count`` and reject counts by reason.

    Columns after the last one referenced by a key or rule cannot affect the result and are not read.
    """
    snapshot_keys = [*spec.scope, SNAPSHOT_DATE]
    is_referenced = [
        name in spec.keys or contains_identifier(spec.passes_rules, name)
        for name in history.columns
    ]
    sort_columns = [
        quoted(name)
        for position, name in enumerate(history.columns)
        if any(is_referenced[position:])
    ]

    key_exprs = {
        "_has_key": spec.has_key,
        **{f"_key_{index}": key for index, key in enumerate(spec.cast_keys)},
    }
    by_key = blanks_to_null(history, spec.blanks).groupBy(
        struct(*snapshot_keys).alias("_snapshot"), *to_aliased_columns(key_exprs)
    )
    deduped_df = by_key.agg(
        count("*").alias("_copies"), F.min(struct(*sort_columns)).alias("_winner")
    )
    count_exprs = {
        "row_count": "sum(_copies)",
        "missing_key": "sum(if(_has_key, 0, _copies))",
        "duplicate_key": "sum(if(_has_key, _copies - 1, 0))",
        "failed_rule": f"count_if(_has_key AND NOT ({spec.passes_rules}))",
    }
    typed_df = cast_columns(
        deduped_df.select("_snapshot", "_has_key", "_copies", "_winner.*"), spec.casts
    )
    return (
        typed_df.groupBy("_snapshot")
        .agg(*to_aliased_columns(count_exprs))
        .select("_snapshot.*", *count_exprs)
    )


def _split_clean_and_suspect(
    snapshot: DataFrame, spec: TableSpec
) -> tuple[DataFrame | None, DataFrame]:
    """Split a snapshot into cast rows known to be clean and the uncast rows of all suspect keys.

    Splitting only helps if the suspect keys can be broadcast. Otherwise it would cost two shuffles to save
    one and send all duplicates of a key to one task, so ``(None, snapshot)`` is returned instead.
    """
    typed_df = cast_columns(snapshot, spec.casts)
    suspect_keys = find_suspect_keys(
        typed_df,
        spec.cast_keys,
        is_flawed=f"NOT ({spec.has_key} AND {spec.passes_rules})",
    )
    if not fits_broadcast(suspect_keys):
        return None, snapshot
    # Cast after the join, so that the casts and derived columns copy each row only once.
    # The coalesce moves no data, but separates code generation for the scan and joins from the casts. Combined,
    # the generated code is too large to compile, and each of those steps would then copy the row.
    clean_df = exclude_keys(snapshot, spec.cast_keys, suspect_keys).coalesce(
        ALL_PARTITIONS
    )
    return cast_columns(clean_df, spec.casts), filter_to_keys(
        snapshot, spec.cast_keys, suspect_keys
    )
