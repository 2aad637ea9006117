"""Warn-only data quality rules: violations are counted on every run, but no rows are dropped."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hashmark.operators.quality import count_violations
from hashmark.plans import silver
from hashmark.plans.model import open_model
from hashmark.sources.warehouse import Table, Warehouse


def get_warning_log_table(warehouse: Warehouse, table_name: str) -> Table:
    """Return the audit table that logs a table's violation counts per ``run_number``, season and rule."""
    return warehouse.table("audit", f"{table_name}_warnings")


def count_warnings(
    table_name: str, rows: DataFrame, warnings: Mapping[str, str]
) -> DataFrame:
    """Count a table's violations per season and rule. The season is null if the table has no season column."""
    if "season" not in rows.columns:
        rows = rows.withColumn("season", lit(None).cast("int"))
    return count_violations(rows, warnings, ["season"]).select(
        lit(table_name).alias("table_name"), "*"
    )


def record_warnings(
    warehouse: Warehouse,
    run_number: int,
    table_name: str,
    rows: DataFrame,
    warnings: Mapping[str, str],
) -> None:
    """Write a table's violation counts to its warning log, overwriting any existing counts for the same run."""
    counts_df = count_warnings(table_name, rows, warnings).select(
        lit(run_number).alias("run_number"), "*"
    )
    get_warning_log_table(warehouse, table_name).replace_partitions(
        counts_df, ["run_number"]
    )


def warning_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Count the cleaned plays and games that violate each warn-only rule, per season."""
    rules_by_table = {
        table.name: table.spec.warnings
        for table in silver.CORE_TABLES
        if table.spec.warnings
    }
    table_dfs = open_model(spark, location).tables(*rules_by_table)
    return reduce(
        DataFrame.union,
        map(count_warnings, rules_by_table, table_dfs, rules_by_table.values()),
    )
