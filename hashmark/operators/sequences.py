"""Skew-tolerant row numbers and running aggregates within groups.

A window function sorts each group in a single task. This module range-partitions oversized groups
into consecutive blocks instead. Each block is processed independently and then merged with the
aggregate of the preceding blocks, which gives exactly the same result as the window function.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    monotonically_increasing_id,
    spark_partition_id,
)

from hashmark.operators.lookups import lookup, materialize_for_broadcast
from hashmark.runtime import (
    materialize,
    materialize_measured,
    shuffle_partitions,
    sorting_tasks,
)

SMALL_GROUP_SETTING = "spark.hashmark.smallGroupRows"
SMALL_GROUP_ROWS = 20_000
BLOCK = "_block"
# Increments by one per row within a block.
POSITION = "_position"


class MergeableAggregate(NamedTuple):
    """An aggregate function and a null-safe function that merges two of its partial results."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))
MIN = MergeableAggregate(F.min, least)
MAX = MergeableAggregate(F.max, greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped and ordered by ``order_within_groups``. Each method adds columns; ``rows`` returns the result."""

    frame: DataFrame
    by: Sequence[str]
    order: Sequence[Column | str]
    blocks: int | None

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(BLOCK, POSITION) if self.blocks else self.frame

    def numbered(self, name: str) -> Self:
        """Add a 1-based row number: an int if grouped, otherwise a bigint. Ties get consecutive numbers."""
        if not self.blocks:
            row_number = F.row_number().over(
                Window.partitionBy(*self.by).orderBy(*self.order)
            )
            return replace(self, frame=self.frame.withColumn(name, row_number))

        block_keys = [BLOCK, *self.by]
        block_stats = self.frame.groupBy(block_keys).agg(
            count("*").alias("_rows"), F.max(POSITION).alias("_last")
        )
        last_row_number = F.sum("_rows").over(
            Window.partitionBy(*self.by).orderBy(BLOCK)
        )
        offsets = block_stats.select(
            *block_keys, (last_row_number - col("_last")).alias("_offset")
        )
        # The number of groups is unbounded, but an ungrouped table has only one offset per block.
        offsets = materialize_for_broadcast(offsets) if self.by else broadcast(offsets)
        row_number = (col(POSITION) + col("_offset")).cast(
            "int" if self.by else "bigint"
        )
        joined_df = lookup(self.frame, offsets, block_keys, nulls_match=True)
        return replace(
            self, frame=joined_df.withColumn(name, row_number).drop("_offset")
        )

    def running(
        self,
        agg: MergeableAggregate,
        values: Mapping[str, Column],
        *,
        include_current: bool = True,
    ) -> Self:
        """Add a running aggregate within each group for every entry in ``values``, named after its key."""
        block_keys = [BLOCK, *self.by] if self.blocks else self.by
        frame_end = Window.currentRow if include_current else -1
        window = (
            Window.partitionBy(*block_keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        running_aggs = {
            name: agg.aggregate(value).over(window) for name, value in values.items()
        }
        if not self.blocks:
            return replace(self, frame=self.frame.withColumns(running_aggs))

        partial_df = self.frame.repartitionById(self.blocks, BLOCK).withColumns(
            running_aggs
        )
        # Safe to broadcast: each block boundary splits at most one group, so there are fewer rows than blocks.
        prefix_df = broadcast(self._carried(agg, values))
        merged_aggs = {
            name: agg.merge(col(f"_carried_{name}"), col(name)) for name in values
        }
        merged_df = lookup(
            partial_df, prefix_df, block_keys, nulls_match=True
        ).withColumns(merged_aggs)
        return replace(
            self, frame=merged_df.drop(*(f"_carried_{name}" for name in values))
        )

    def _carried(
        self, agg: MergeableAggregate, values: Mapping[str, Column]
    ) -> DataFrame:
        """Return the aggregates over a group's preceding blocks, for each block after the group's first."""
        block_totals = self.frame.groupBy(BLOCK, *self.by).agg(
            *(agg.aggregate(value).alias(name) for name, value in values.items())
        )
        window = (
            Window.partitionBy(*self.by)
            .orderBy(BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = [
            agg.aggregate(col(name)).over(window).alias(f"_carried_{name}")
            for name in values
        ]
        has_preceding = (count("*").over(window) > 0).alias("_continues")
        return (
            block_totals.select(BLOCK, *self.by, *prefix_aggs, has_preceding)
            .filter("_continues")
            .drop("_continues")
        )


def order_within_groups(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str]
) -> OrderedGroups:
    """Materialize ``df`` for ordering within groups, range-partitioning it into blocks if any group is skewed.

    Without ``group_keys``, the whole table is one group and is always range-partitioned. The partition count
    is increased if the data is too large to sort in the session's shuffle partitions.
    """
    default_partitions = shuffle_partitions(df.sparkSession)
    df, metrics = materialize_measured(df, {"rows": "count(*)"})
    num_partitions = max(default_partitions, sorting_tasks(df, metrics["rows"]))
    # Spark only coalesces small partitions when no explicit partition count is given.
    partition_args = (
        [num_partitions, *group_keys]
        if num_partitions > default_partitions
        else group_keys
    )
    if group_keys and not _has_skewed_group(
        df, group_keys, metrics["rows"], num_partitions
    ):
        return OrderedGroups(
            (
                df.repartition(*partition_args)
                if num_partitions > default_partitions
                else df
            ),
            group_keys,
            order_by,
            blocks=None,
        )
    # The row id is a tiebreaker that lets identical rows span partitions. It is deterministic
    # across task retries, which read the same files in the same order.
    indexed_df = df.withColumn("_arrival", monotonically_increasing_id())
    partitioned_df = indexed_df.repartitionByRange(
        *partition_args, *order_by, "_arrival"
    )
    sorted_df = partitioned_df.drop("_arrival").sortWithinPartitions(
        *group_keys, *order_by
    )
    positioned_df = sorted_df.withColumns(
        {BLOCK: spark_partition_id(), POSITION: monotonically_increasing_id()}
    )
    return OrderedGroups(
        materialize(positioned_df), group_keys, [POSITION], num_partitions
    )


def _has_skewed_group(
    df: DataFrame, group_keys: Sequence[str], row_count: int, num_partitions: int
) -> bool:
    threshold = int(
        df.sparkSession.conf.get(SMALL_GROUP_SETTING, str(SMALL_GROUP_ROWS))
    )
    group_sizes = df.groupBy(*group_keys).agg(count("*").alias("_rows"))
    return (
        row_count > threshold
        and not group_sizes.filter(
            col("_rows") > max(threshold, row_count / num_partitions)
        ).isEmpty()
    )
