"""Prepare scatter plot data: each point's quadrant relative to the means, and its draw order."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, avg, col, when

from hashmark.functions.expressions import quoted
from hashmark.functions.numeric import is_finite
from hashmark.operators.columns import cast_columns, require_columns
from hashmark.operators.lookups import lookup, materialize_for_broadcast
from hashmark.operators.sequences import order_within_groups
from hashmark.runtime import materialize

# Values this close to a mean count as equal to it, so that summation order cannot change a point's quadrant.
TOLERANCE = 1e-9


class Labels(NamedTuple):
    """Quadrant labels as plotted, after any axis inversion. Top right is always best."""

    top_left: str = "top_left"
    top_right: str = "top_right"
    bottom_left: str = "bottom_left"
    bottom_right: str = "bottom_right"


class Axes(NamedTuple):
    """The two columns to compare. Invert an axis on which lower is better; values are never negated."""

    x: str
    y: str
    labels: Labels = Labels()
    invert_x: bool = False
    invert_y: bool = False


@dataclass(frozen=True)
class ScatterResult:
    """The ``points`` with their quadrants, and the rows ``skipped`` because x or y is null or non-finite."""

    points: DataFrame
    skipped: DataFrame


def assign_quadrants(
    rows: DataFrame,
    axes: Axes,
    *,
    by: Sequence[str] = (),
    volume: str | None = None,
    ties: Sequence[str] = ()
) -> ScatterResult:
    """Add ``mean_x``, ``mean_y`` and ``quadrant``, with one pair of unweighted means per ``by`` group.

    A point on a mean counts as top or right. With a ``volume`` column, ``draw_order`` numbers each
    group by ascending volume, nulls last, and then by ``ties``, so higher-volume points are drawn on top.
    Added columns replace existing ones of the same name, so the output can be reprocessed with other axes.
    """
    require_columns(rows, [axes.x, axes.y, *by, *ties, *([volume] if volume else [])])
    x, y = quoted(axes.x), quoted(axes.y)
    typed_df = cast_columns(rows, {axes.x: "double", axes.y: "double"})
    is_plottable = (is_finite(x) & is_finite(y)).eqNullSafe(True)
    if volume:
        ordering = order_within_groups(
            typed_df, by, [is_plottable.desc(), asc_nulls_last(quoted(volume)), *ties]
        )
        materialized_df = ordering.rows
        points = ordering.numbered("_draw_order").rows
    else:
        materialized_df = points = materialize(typed_df)

    means = (
        materialized_df.filter(is_plottable)
        .groupBy(*by)
        .agg(avg(x).alias("_mean_x"), avg(y).alias("_mean_y"))
    )
    if by:
        points = lookup(points, materialize_for_broadcast(means), by, nulls_match=True)
    else:
        points = points.withColumns(
            {name: means.select(name).scalar() for name in means.columns}
        )

    new_columns = {
        "mean_x": col("_mean_x"),
        "mean_y": col("_mean_y"),
        "quadrant": _quadrant_label(axes),
    }
    new_columns |= {"draw_order": col("_draw_order")} if volume else {}
    passthrough_columns = [
        quoted(name) for name in rows.columns if name.lower() not in new_columns
    ]
    result_df = points.filter(is_plottable).select(
        *passthrough_columns,
        *(column.alias(name) for name, column in new_columns.items())
    )
    return ScatterResult(result_df, materialized_df.filter(~is_plottable))


def _quadrant_label(axes: Axes) -> Column:
    is_right = _is_mean_or_better(col(quoted(axes.x)), col("_mean_x"), axes.invert_x)
    is_top = _is_mean_or_better(col(quoted(axes.y)), col("_mean_y"), axes.invert_y)
    labels = axes.labels
    return (
        when(is_top & is_right, labels.top_right)
        .when(is_top, labels.top_left)
        .when(is_right, labels.bottom_right)
        .otherwise(labels.bottom_left)
    )


def _is_mean_or_better(value: Column, mean: Column, lower_is_better: bool) -> Column:
    return value <= mean + TOLERANCE if lower_is_better else value >= mean - TOLERANCE
