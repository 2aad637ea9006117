"""Register stored tables in the session catalog so other applications and BI tools can query them by name."""

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from hashmark.functions.expressions import quoted
from hashmark.plans.dictionary import LAYERS, TableEntry
from hashmark.runtime import files, literal_table, map_concurrently
from hashmark.sources.warehouse import Table, Warehouse


def register_tables(
    warehouse: Warehouse, database_prefix: str = ""
) -> dict[str, TableEntry]:
    """Register stored tables as external tables ``<database_prefix><layer>.<name>`` with comments, and return their entries.

    The catalog stores each table's location, schema and partitions, so call ``refresh_registrations`` after a refresh.
    """
    files.write_text(
        warehouse.spark,
        _record(warehouse),
        json.dumps(sorted({*_read_registered_prefixes(warehouse), database_prefix})),
    )
    registered_tables, tables_to_register = {}, []
    for layer, entries in LAYERS.items():
        database, stored_tables = f"{database_prefix}{layer}", warehouse.stored(
            layer, entries
        )
        if stored_tables:
            warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        registered_tables |= {
            f"{database}.{name}": entries[name] for name in stored_tables
        }
        tables_to_register += [
            (table, f"{quoted(database)}.{name}", entries[name])
            for name, table in stored_tables.items()
        ]
    map_concurrently(
        warehouse.spark, lambda args: _register_table(*args), tables_to_register
    )
    return registered_tables


def refresh_registrations(warehouse: Warehouse) -> None:
    """Re-register the current tables under every previously used database prefix."""
    for prefix in _read_registered_prefixes(warehouse):
        register_tables(warehouse, prefix)


def inspect_catalog(
    spark: SparkSession, registered_tables: dict[str, TableEntry]
) -> DataFrame:
    """Query each registered table through the catalog and return its grain, description and row count.

    ``repeated_keys`` is the number of duplicated grain keys. It is null for tables without a declared grain.
    """

    def count_rows_per_key(name: str) -> DataFrame:
        return (
            spark.table(name)
            .groupBy(*registered_tables[name].grain)
            .count()
            .select(lit(name), "count")
        )

    def describe_table(name: str) -> tuple[str, str | None, str]:
        return (
            name,
            ",".join(registered_tables[name].grain) or None,
            spark.catalog.getTable(name).description,
        )

    tables_df = literal_table(
        spark,
        map(describe_table, registered_tables),
        "qualified_name string, grain string, description string",
    )
    zero_counts_df = tables_df.selectExpr("qualified_name", "0L AS rows")
    key_counts_by_table = reduce(
        DataFrame.union,
        map_concurrently(spark, count_rows_per_key, registered_tables),
        zero_counts_df,
    ).groupBy("qualified_name")
    counts_df = key_counts_by_table.agg(
        F.sum("rows").alias("row_count"),
        count_if(col("rows") > 1).alias("repeated_keys"),
    )
    duplicate_key_count = when(col("grain").isNotNull(), col("repeated_keys"))
    return tables_df.join(counts_df, "qualified_name").withColumn(
        "repeated_keys", duplicate_key_count
    )


def _register_table(table: Table, name: str, entry: TableEntry) -> None:
    spark = table.spark
    # Dropping an external table removes only its metadata, but dropping a managed table would delete its data.
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(f"{name} is taken by something other than an external table")
    spark.sql(f"DROP TABLE IF EXISTS {name}")

    partition_columns = table.partition_columns()
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_columns)})" if partition_columns else ""
    )
    table_clauses = f"{partition_clause} COMMENT {entry.description!r} LOCATION {files.qualify_path(spark, table.rows_path())!r}"
    spark.sql(
        f"CREATE TABLE {name} ({table.schema().toDDL()}) USING parquet {table_clauses}"
    )
    if partition_columns:
        spark.catalog.recoverPartitions(name)


def _record(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/_registered"


def _read_registered_prefixes(warehouse: Warehouse) -> list[str]:
    return json.loads(files.read_text(warehouse.spark, _record(warehouse)) or "[]")
