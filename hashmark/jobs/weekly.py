"""Weekly job that refreshes the warehouse, then writes the data for the current season's charts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hashmark.jobs.gold import refresh_gold
from hashmark.jobs.silver import refresh_silver, include_stored_tables
from hashmark.plans.model import Model, open_feeds
from hashmark.plans.silver import CORE_TABLES
from hashmark.plans.star import filter_seasons
from hashmark.reports.standing import (
    POOLS,
    REPORTS,
    build_report,
    get_latest_completed_weeks,
)
from hashmark.runtime import map_concurrently
from hashmark.sources.feeds import FeedReader
from hashmark.sources.warehouse import Warehouse, create_scratch_warehouse


def run_weekly(
    feeds: FeedReader,
    warehouse: Warehouse,
    season: int,
    cutoffs: Mapping[str, float] | None = None,
    report: str | None = None,
) -> DataFrame:
    """Refresh silver and gold, then run ``write_reports`` on the stored gold tables only if both succeed."""
    _validate_report_options(cutoffs, report)
    silver_model = refresh_silver(
        feeds, warehouse, include_stored_tables(warehouse, CORE_TABLES)
    )
    return write_reports(
        refresh_gold(silver_model, warehouse), warehouse, season, cutoffs, report
    )


def write_reports(
    model: Model,
    warehouse: Warehouse,
    season: int,
    cutoffs: Mapping[str, float] | None = None,
    report: str | None = None,
) -> DataFrame:
    """Write a table per report, or only for ``report``. Return their unioned chart points, with ``through_week``."""
    _validate_report_options(cutoffs, report)

    def write_report(name: str) -> DataFrame:
        table = warehouse.table("reports", name)
        table.replace(build_report(model, name, season, cutoffs))
        return _to_report_points(name, table.read())

    points_df = reduce(
        DataFrame.union,
        map_concurrently(
            warehouse.spark, write_report, [report] if report else REPORTS
        ),
    )
    latest_completed = get_latest_completed_weeks(
        filter_seasons(model.dim_game, [season])
    ).first()
    return points_df.withColumn(
        "through_week",
        lit(latest_completed.week if latest_completed else None).cast("int"),
    )


def _validate_report_options(
    cutoffs: Mapping[str, float] | None, report: str | None
) -> None:
    if report is not None and report not in REPORTS:
        raise ValueError(
            f"there is no report {report!r}; the reports are {', '.join(REPORTS)}"
        )
    if unknown := set(cutoffs or ()).difference(POOLS):
        raise ValueError(
            f"there is no cutoff {min(unknown)!r}; the cutoffs are {', '.join(POOLS)}"
        )


def _to_report_points(name: str, df: DataFrame) -> DataFrame:
    report = REPORTS[name]
    entity_col, label_col = (
        ("player_id", "player_name") if report.pool else ("team_id", "team_abbr")
    )
    id_exprs = [
        f"'{name}' AS report",
        f"{entity_col} AS entity_id",
        f"{label_col} AS label",
        "team_abbr",
    ]
    return df.selectExpr(
        *id_exprs,
        f"{report.axes.x} AS x",
        f"{report.axes.y} AS y",
        "mean_x",
        "mean_y",
        "quadrant",
    )


def weekly_report_run(
    spark: SparkSession, location: str, season: int = 2026
) -> DataFrame:
    """Refresh silver and gold, then return the points of all nine charts for one regular season."""
    return run_weekly(
        open_feeds(spark, location), create_scratch_warehouse(spark), season
    )
