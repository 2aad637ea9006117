"""Change detection between snapshots: row-level diffs and SCD Type 2 history.

Both first deduplicate each snapshot by key, so a key's window holds one row per snapshot date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    expr,
    get,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from hashmark.functions.expressions import (
    all_not_null,
    differing_fields,
    to_aliased_columns,
    quoted,
)
from hashmark.operators.dedupe import least_rows
from hashmark.operators.lookups import lookup
from hashmark.operators.snapshots import (
    SNAPSHOT_DATE,
    filter_to_snapshots,
    build_snapshot_calendar,
)
from hashmark.runtime import materialize


def diff_snapshots(
    history: DataFrame, keys: Sequence[str], scope: Sequence[str]
) -> DataFrame:
    """Return one row per snapshot and key that was ``added``, ``removed`` or ``changed`` since ``previous_date``.

    ``changed_columns`` lists the columns that differ, sorted and comma-separated. Rows with a null
    key column are ignored, and a scope's first snapshot serves only as a baseline.

    A first pass shuffles only a hash of each row to find the changed keys. Full rows are fetched for those
    keys only, and after deduplication their string columns are also replaced with hashes.
    """
    snapshot_keys = [*scope, SNAPSHOT_DATE]
    value_columns = sorted(
        set(history.columns).difference(scope, keys, [SNAPSHOT_DATE])
    )
    calendar = materialize(
        build_snapshot_calendar(history, scope).dropna(
            how="all", subset=["previous_date", "next_date"]
        )
    )
    keyed_df = filter_to_snapshots(history, calendar, scope).filter(
        all_not_null(map(quoted, keys))
    )
    changed_keys = _find_changed_keys(keyed_df, calendar, keys, scope, value_columns)
    changed_df = lookup(
        keyed_df, changed_keys, changed_keys.columns, "left_semi", nulls_match=True
    )
    deduped_df = least_rows(
        changed_df, [quoted(name) for name in (*snapshot_keys, *keys)]
    )
    versions = lookup(deduped_df, calendar, snapshot_keys, nulls_match=True)

    types = dict(history.dtypes)
    value_exprs = {
        name: f"unhex(md5({quoted(name)}))" if types[name] == "string" else quoted(name)
        for name in value_columns
    }
    content = struct(*to_aliased_columns(value_exprs)).alias("content")
    window = Window.partitionBy(*scope, *keys).orderBy(SNAPSHOT_DATE)
    previous_content = when(
        lag(SNAPSHOT_DATE).over(window) == col("previous_date"),
        lag("content").over(window),
    )
    is_retained = lead(SNAPSHOT_DATE).over(window).eqNullSafe(col("next_date"))
    packed_df = versions.select(
        *snapshot_keys, *keys, "previous_date", "next_date", content
    )
    comparison_df = packed_df.withColumns(
        {"before": previous_content, "stays": is_retained}
    )

    changed_columns_sql = differing_fields("content", "before", value_columns)
    upsert_event = f"""struct(
        {SNAPSHOT_DATE}, previous_date,
        CASE WHEN previous_date IS NULL THEN NULL
             WHEN before IS NULL THEN 'added'
             WHEN before != content THEN 'changed' END AS change,
        if(before != content, concat_ws(',', {changed_columns_sql}), NULL) AS changed_columns)"""
    delete_event = f"""struct(
        next_date AS {SNAPSHOT_DATE}, {SNAPSHOT_DATE} AS previous_date,
        if(stays, NULL, 'removed') AS change, string(NULL) AS changed_columns)"""
    events = comparison_df.select(
        *scope, *keys, expr(f"inline(array({upsert_event}, {delete_event}))")
    )
    return events.filter("change IS NOT NULL").select(
        *snapshot_keys, *keys, "previous_date", "change", "changed_columns"
    )


def _find_changed_keys(
    df: DataFrame,
    calendar: DataFrame,
    keys: Sequence[str],
    scope: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return the keys that are missing from a snapshot of their scope, or whose row hashes differ."""
    # xxhash64 skips nulls, so without the null flags a value could move to another column undetected.
    hash_inputs = [f"{quoted(name)}, {quoted(name)} IS NULL" for name in value_columns]
    digests = df.select(
        *scope,
        *keys,
        SNAPSHOT_DATE,
        expr(f"xxhash64({', '.join(['0', *hash_inputs])}) AS _digest"),
    )
    agg_exprs = {
        "_varies": "min(_digest) != max(_digest)",
        "_seen": f"size(collect_set({SNAPSHOT_DATE}))",
    }
    snapshot_counts = calendar.groupBy(struct(*scope).alias("_scope")).agg(
        count("*").alias("_pulls")
    )
    key_stats = (
        digests.groupBy(*scope, *keys)
        .agg(*to_aliased_columns(agg_exprs))
        .withColumn("_scope", struct(*scope))
    )
    return materialize(
        lookup(key_stats, snapshot_counts, ["_scope"])
        .filter("_varies OR _seen < _pulls")
        .select(*scope, *keys)
    )


def merge_scd2_versions(
    versions: DataFrame | None,
    snapshots: DataFrame,
    dates: Sequence[date],
    key: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Merge the full snapshots for ``dates``, all newer than ``versions``, into that SCD Type 2 history.

    A version is a run of consecutive snapshots in which a key's ``tracked_columns`` are unchanged. It is
    valid from its first date until the first snapshot after the run, or open-ended while it is current.
    """
    dates = sorted(dates)
    calendar = lit(dates).cast("array<date>")
    next_date = get(calendar, array_position(calendar, col(SNAPSHOT_DATE)).cast("int"))
    incoming_df = snapshots.filter(
        col(SNAPSHOT_DATE).isin(dates) & col(key).isNotNull()
    )
    intervals = least_rows(incoming_df, [quoted(key), SNAPSHOT_DATE]).select(
        key,
        *tracked_columns,
        col(SNAPSHOT_DATE).alias("valid_from"),
        next_date.alias("valid_to"),
    )
    if versions is not None:
        existing_df = versions.withColumn(
            "valid_to", coalesce("valid_to", get(calendar, 0))
        )
        intervals = intervals.union(existing_df.select(intervals.columns))

    window = Window.partitionBy(key).orderBy("valid_from")
    values = struct(*tracked_columns)
    is_same_version = (lag("valid_to").over(window) == col("valid_from")) & (
        lag(values).over(window) == values
    )
    flagged_df = intervals.withColumn("starts", when(is_same_version, 0).otherwise(1))
    numbered_df = flagged_df.withColumn(
        "version", F.sum("starts").over(window).cast("int")
    )
    merged_df = numbered_df.groupBy(key, "version", *tracked_columns).agg(
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", "valid_from").alias("valid_to"),
    )
    return merged_df.withColumn("is_current", isnull("valid_to"))
