"""Micro-batch processing and idempotent table upserts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hashmark.runtime import files, literal_table
from hashmark.sources.inbox import Inbox
from hashmark.sources.revisions import RevisionStore
from hashmark.sources.warehouse import Warehouse


def prepare_checkpoint(
    warehouse: Warehouse, stream_name: str, inbox: Inbox, *sinks: RevisionStore
) -> str:
    """Return a stream's checkpoint location. If the inbox was rebuilt, use a new one and truncate ``sinks``."""
    checkpoint = warehouse.checkpoint(f"{stream_name}-{inbox.generation}")
    if inbox.generation and not files.exists(warehouse.spark, checkpoint):
        for sink in sinks:
            sink.current()
            sink.table.start_over()
    return checkpoint


def process_available_batches(
    stream_df: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None]
) -> None:
    """Process all available data with ``batch_fn(batch_df, batch_id)``, then stop.

    An interrupted micro-batch is replayed with the same batch ID on the next run.
    """
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    )
    query = writer.foreachBatch(batch_fn).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert(
    sink: RevisionStore,
    updates_df: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite a table with ``merge_fn(existing_df, updates_df)``, reading only affected partitions if partitioned.

    Each micro-batch is committed as a table revision, so a replayed batch is not merged twice.
    """
    if sink.current() == f"batch {batch_id}":
        return
    table = sink.table
    partition_column = sink.partition_column
    affected_partitions = []
    existing_df = (
        table.read()
        if table.exists()
        else literal_table(table.spark, [], updates_df.schema)
    )
    if partition_column:
        affected_partitions = [
            value
            for (value,) in updates_df.select(partition_column).distinct().collect()
        ]
        existing_df = existing_df.filter(
            col(partition_column).isin(affected_partitions)
        )
    sink.commit(
        merge_fn(existing_df, updates_df), f"batch {batch_id}", affected_partitions
    )
