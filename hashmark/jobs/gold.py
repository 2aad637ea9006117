"""Write and publish the gold star schema."""

from collections.abc import Collection, Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hashmark.plans.model import (
    GOLD_STAGES,
    GOLD_TABLES,
    Model,
    model_as_of,
    open_feeds,
)
from hashmark.plans.published import TEAM_DETAIL_COLUMNS
from hashmark.runtime import map_concurrently
from hashmark.sources.warehouse import Warehouse, create_scratch_warehouse

# Aggregates large enough to be partitioned by season, like the fact table.
SEASON_AGGREGATES = ("agg_player_game", "agg_player_season")
# EPA columns used for cross-table reconciliation; each table has at most one.
EPA_COLUMNS = ("epa", "total_epa", "off_epa")


def repartition_by_season(df: DataFrame) -> DataFrame:
    """Rebalance hash-partitioned rows by season to avoid writing a file per season from every task."""
    return df.hint("rebalance", "season")


def write_gold_tables(
    model: Model, warehouse: Warehouse, table_names: Iterable[str]
) -> Model:
    """Overwrite mutually independent gold tables concurrently and return a model backed by them."""
    tables = {name: warehouse.table("gold", name) for name in table_names}

    def write_table(name: str) -> None:
        df = getattr(model, name)
        if name in SEASON_AGGREGATES:
            df = repartition_by_season(df)
        tables[name].replace(
            df, ["season"] if name in ("fact_play", *SEASON_AGGREGATES) else []
        )

    map_concurrently(warehouse.spark, write_table, tables)
    return model.using(**tables)


def refresh_gold(
    silver_model: Model, warehouse: Warehouse, seasons: Collection[int] | None = None
) -> Model:
    """Overwrite all gold tables, make them queryable by name in SQL, and return a model backed by them.

    Each stage reads the tables written by earlier stages. If ``seasons`` is given, plays and games
    from all other seasons are dropped, even if they were previously stored.
    """
    input_tables = {
        name: table
        for name, table in silver_model.stored.items()
        if name not in GOLD_TABLES
    }
    model = Model(
        silver_model.spark,
        silver_model.feed,
        input_tables,
        seasons,
        silver_model.unverified,
    )
    for stage in GOLD_STAGES:
        model = write_gold_tables(model, warehouse, stage)
    warehouse.publish("gold", GOLD_TABLES)
    return model


def summarize_gold(warehouse: Warehouse) -> DataFrame:
    """Return the row count and total EPA per gold table and season. A season's EPA is the same at every grain."""

    def select_season_epa(name: str) -> DataFrame:
        df = warehouse.table("gold", name).read()
        season_expr = "season" if "season" in df.columns else "NULL"
        epa_expr = next(
            (column for column in EPA_COLUMNS if column in df.columns), "NULL"
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            f"int({season_expr}) AS season",
            f"double({epa_expr}) AS epa",
        )

    combined_df = reduce(
        DataFrame.union,
        map_concurrently(warehouse.spark, select_season_epa, GOLD_TABLES),
    )
    return combined_df.groupBy("table_name", "season").agg(
        count("*").alias("row_count"), F.sum("epa").alias("epa_total")
    )


def gold_refresh(
    spark: SparkSession, location: str, seasons: Collection[int] | None = None
) -> DataFrame:
    """Write and publish the eleven gold tables, and summarize each by season."""
    warehouse = create_scratch_warehouse(spark)
    refresh_gold(Model(spark, open_feeds(spark, location)), warehouse, seasons)
    return summarize_gold(warehouse)


def season_scope(
    spark: SparkSession, location: str, seasons: Collection[int] = (2025, 2026)
) -> DataFrame:
    """Write the gold tables for the given seasons only; the dimensions keep every team and player."""
    return gold_refresh(spark, location, seasons)


def team_season_as_of(
    spark: SparkSession, location: str, day: date = date(2026, 9, 29)
) -> DataFrame:
    """Return team-season aggregates as of a past date, excluding later corrections."""
    return model_as_of(spark, location, day).agg_team_season.drop(*TEAM_DETAIL_COLUMNS)
