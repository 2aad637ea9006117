"""The warehouse: named Parquet tables under ``<root>/<layer>/<name>``."""

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hashmark.operators.drift import LINEAGE_COLUMNS, restore_rescued
from hashmark.operators.snapshots import SNAPSHOT_DATE
from hashmark.runtime import (
    configure_wide_tables,
    files,
    literal_table,
    map_concurrently,
    scratch_folder,
    write_parquet,
)
from hashmark.sources.feeds import FEEDS, Feed
from hashmark.sources.inbox import Inbox

# A table's data alternates between these two directories on each full overwrite.
STORAGE_SLOTS = ("a", "b")


@dataclass(frozen=True)
class Table:
    """A Parquet table with two storage slots and a metadata file for the active slot, schema and properties (notes).

    A full overwrite goes to the inactive slot and is committed by saving the metadata. The previous version
    therefore stays readable during a write and after a failed one, and running queries can finish.
    The stored schema preserves column order and lets empty or widened tables be read without schema inference.
    """

    spark: SparkSession
    path: str

    def schema(self) -> StructType | None:
        """Return the stored schema, or None if there is none."""
        schema_json = self.note("schema")
        return StructType.fromJson(schema_json) if schema_json else None

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return self.note("schema") is not None

    def rows_path(self) -> str:
        """Return the active data directory."""
        return f"{self.path}/{self.note('side', STORAGE_SLOTS[0])}"

    def partition_columns(self) -> list[str]:
        return self.note("partition_by", [])

    def read(self) -> DataFrame:
        """Read the current version of the table. Call again after a write."""
        metadata = self._record()
        if "schema" not in metadata:
            raise FileNotFoundError(f"no finished table at {self.path}")
        schema = StructType.fromJson(metadata["schema"])
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.path}/{metadata.get('side', STORAGE_SLOTS[0])}")
            .to(schema)
        )

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        notes: Mapping[str, Any] | None = None,
        measures: Mapping[str, str] | None = None,
    ) -> dict[str, Any]:
        """Atomically overwrite the data and all properties, and return the SQL ``measures`` computed over ``rows``."""
        self._claim()
        inactive_slot = STORAGE_SLOTS[
            self.note("side", STORAGE_SLOTS[0]) == STORAGE_SLOTS[0]
        ]
        metrics = write_parquet(
            rows,
            f"{self.path}/{inactive_slot}",
            partition_by,
            replace="everything",
            measures=measures,
        )
        self._save(
            {
                **(notes or {}),
                **_build_table_metadata(rows, partition_by),
                "side": inactive_slot,
            }
        )
        return metrics

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_by: Sequence[str],
        measures: Mapping[str, str] | None = None,
    ) -> dict[str, Any]:
        """Overwrite only the partitions present in ``rows``, and return the SQL ``measures`` computed over them."""
        self._claim()
        metrics = write_parquet(
            rows,
            self.rows_path(),
            partition_by,
            replace="partitions",
            measures=measures,
        )
        self._amend(_build_table_metadata(rows, partition_by))
        return metrics

    def replace_where(
        self, rows: DataFrame, column: str, values: Collection[int]
    ) -> None:
        """Overwrite the partitions in ``values`` with ``rows``, truncating any that have no new rows."""
        written_values = self.replace_partitions(
            rows, [column], {"values": f"collect_set({column})"}
        )["values"]
        for value in set(values).difference(written_values):
            path = f"{self.rows_path()}/{column}={value:d}"
            if files.exists(self.spark, path):
                write_parquet(
                    literal_table(self.spark, [], rows.drop(column).schema),
                    path,
                    replace="everything",
                )

    def replace_seasons(self, rows: DataFrame, seasons: Collection[int]) -> None:
        self.replace_where(rows, "season", seasons)

    def start_over(self) -> None:
        """Truncate the table and clear its properties, if it exists."""
        if schema := self.schema():
            self.replace(
                literal_table(self.spark, [], schema), self.partition_columns()
            )

    def note(self, name: str, default: Any = None) -> Any:
        """Return a table property, a small JSON value stored in the metadata file."""
        return self._record().get(name, default)

    def set_note(self, name: str, value: Any) -> None:
        """Set a table property to a small JSON value, which persists until the next full overwrite."""
        self._claim()
        self._amend({name: value})

    def _record(self) -> dict[str, Any]:
        return json.loads(
            files.read_text(self.spark, f"{self.path}/_table.json") or "{}"
        )

    def _amend(self, updates: Mapping[str, Any]) -> None:
        metadata = self._record()
        if metadata | updates != metadata:
            self._save(metadata | updates)

    def _save(self, record: Mapping[str, Any]) -> None:
        files.write_text(self.spark, f"{self.path}/_table.json", json.dumps(record))

    def _claim(self) -> None:
        """Create an ownership marker before the first write, so a wrong root cannot overwrite unrelated files."""
        parent, _, name = self.path.rpartition("/")
        marker_path = f"{parent}/_{name}.claimed"
        if not files.exists(self.spark, marker_path):
            if files.exists(self.spark, self.path):
                raise FileExistsError(
                    f"{self.path} was not made by this warehouse and will not be written to"
                )
            files.write_bytes(self.spark, marker_path, b"")


@dataclass(frozen=True)
class Warehouse:
    """Manages the tables of all layers under ``root``, which may be on any file system that Spark can access."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        if not self.root:
            raise ValueError("a location is required for the warehouse")
        configure_wide_tables(self.spark)

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to the named table, whether or not it exists."""
        if not (layer.isidentifier() and name.isidentifier()):
            raise ValueError(f"not a table name: {layer}.{name}")
        return Table(self.spark, f"{self.root}/{layer}/{name}")

    def has_layer(self, layer: str) -> bool:
        """Return whether anything has been written to a layer."""
        return files.exists(self.spark, f"{self.root}/{layer}")

    def stored(self, layer: str, names: Iterable[str]) -> dict[str, Table]:
        """Return the tables in ``names`` that exist, keyed by name."""
        tables = (
            {name: self.table(layer, name) for name in names}
            if self.has_layer(layer)
            else {}
        )
        return {name: table for name, table in tables.items() if table.exists()}

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, stored with its sink tables since neither is usable alone."""
        return f"{self.root}/checkpoints/{stream_name}"

    def start_run(self) -> int:
        """Allocate the next run number, starting at 1. Runs on the same warehouse must not overlap."""
        path = f"{self.root}/_last_run"
        run_number = int(files.read_text(self.spark, path) or 0) + 1
        files.write_text(self.spark, path, str(run_number))
        return run_number

    def publish(self, layer: str, names: Iterable[str]) -> None:
        """Register existing tables as temporary views under their ``view_name``."""

        def register_view(name: str) -> None:
            self.table(layer, name).read().createOrReplaceTempView(
                view_name(layer, name)
            )

        map_concurrently(self.spark, register_view, self.stored(layer, names))

    def feed(self, name: str) -> DataFrame:
        """Read a feed's snapshot history from bronze as a union of all its stat types."""
        feed = FEEDS[name]
        dfs = []
        for table_name, table in self.stored("bronze", feed.tables).items():
            stat_type = feed.tables[table_name]
            dfs.append(
                table.read().withColumn("stat_type", lit(stat_type))
                if stat_type
                else table.read()
            )
        if not dfs:
            raise FileNotFoundError(
                f"nothing of {name} has been loaded into {self.root}"
            )
        return _restore_source_columns(
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs), feed
        )

    def inbox(self, name: str) -> Inbox:
        """Return a feed's bronze table as a streaming source. The feed must not have stat types."""
        table = self.table("bronze", name)
        prepare = partial(_restore_source_columns, feed=FEEDS[name])
        generation = table.note("generation", 0)
        return Inbox(
            self.spark,
            table.rows_path(),
            table.read().schema,
            prepare=prepare,
            generation=generation,
        )


def view_name(layer: str, name: str) -> str:
    """Return a table's SQL view name: ``<name>`` for gold tables and ``<layer>_<name>`` otherwise."""
    return name if layer == "gold" else f"{layer}_{name}"


def _build_table_metadata(
    rows: DataFrame, partition_by: Sequence[str]
) -> dict[str, Any]:
    return {
        "schema": rows.schema.toNullable().jsonValue(),
        "partition_by": list(partition_by),
    }


def _restore_source_columns(rows: DataFrame, feed: Feed) -> DataFrame:
    """Drop lineage columns and restore the source column order, which breaks ties between rows with the same key.

    Values rescued before a column's type was pinned are restored, so pinning a type repairs the
    column's history without re-ingesting any data.
    """
    other_columns = [
        name
        for name in rows.columns
        if name not in (*feed.leading, SNAPSHOT_DATE, *LINEAGE_COLUMNS)
    ]
    column_order = [
        *(name for name in feed.leading if name in rows.columns),
        *other_columns,
        SNAPSHOT_DATE,
    ]
    return restore_rescued(rows, feed.pinned_types).to(
        StructType([rows.schema[name] for name in column_order])
    )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in shared scratch space that lasts until the application ends."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"))
