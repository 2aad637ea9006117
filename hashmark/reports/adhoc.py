"""Ad-hoc analysis: SQL queries over the star schema, and scatter plot data for any DataFrame."""

import logging
import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hashmark.functions.expressions import contains_identifier
from hashmark.operators.quadrants import Axes, assign_quadrants
from hashmark.plans.dictionary import LAYERS
from hashmark.plans.model import GOLD_TABLES, Model, open_model
from hashmark.sources.warehouse import Warehouse, view_name

log = logging.getLogger(__name__)

# Temp views cannot belong to a database, so qualified names are rewritten. String literals and comments are skipped.
QUALIFIED_NAME = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|--[^\n]*|/\*.*?\*/"""
    rf"|(?<![\w.`])`?(?P<layer>{'|'.join(LAYERS)})`?\.`?(?P<name>\w+)`?",
    re.IGNORECASE | re.DOTALL,
)
IDENTIFIER_PARAMETER = re.compile(r"IDENTIFIER\s*\(\s*:(\w+)\s*\)", re.IGNORECASE)
# These keywords let a statement access tables without naming them in the SQL text.
INDIRECT_KEYWORDS = ("SHOW", "IDENTIFIER", "EXECUTE")

# Joins dim_team as a role-playing dimension (offense and defense), and dim_player on the rusher, receiver or passer.
PRODUCTION_BY_MATCHUP = """
    SELECT play.season, game.roof,
           offense.team_division AS offense_division, defense.team_division AS defense_division,
           player.position_group,
           count(*) AS plays, sum(play.is_explosive) AS explosives, sum(play.epa) / count(*) AS epa_per_play
    FROM fact_play AS play
    LEFT JOIN dim_game AS game ON game.game_id = play.game_id
    LEFT JOIN dim_player AS player
           ON player.player_id = coalesce(play.rusher_player_id, play.receiver_player_id, play.passer_player_id)
    LEFT JOIN dim_team AS offense ON offense.team_id = play.posteam_team_id
    LEFT JOIN dim_team AS defense ON defense.team_id = play.defteam_team_id
    WHERE play.is_scrimmage_play = 1
    GROUP BY ALL
"""


def run_sql(
    model: Model,
    text: str,
    parameters: Mapping[str, Any] | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run Spark SQL against a model's gold tables and a warehouse's other tables; ``:name`` marks a parameter.

    Reference a table as ``<layer>.<name>`` or by its ``view_name``. All stored tables are registered as temp
    views. Derived tables are registered only if the query names them or uses ``INDIRECT_KEYWORDS``. Views from
    earlier calls are dropped first, so stale data from another location or date cannot be read.
    """
    text = QUALIFIED_NAME.sub(_resolve_view_name, text)
    sql_args = dict(parameters or {})
    for name in sql_args.keys() & IDENTIFIER_PARAMETER.findall(text):
        sql_args[name] = QUALIFIED_NAME.sub(_resolve_view_name, sql_args[name])

    for layer, layer_tables in LAYERS.items():
        for name in layer_tables:
            model.spark.catalog.dropTempView(view_name(layer, name))
        if warehouse and layer != "gold":
            warehouse.publish(layer, layer_tables)
    direct_refs_only = not any(
        contains_identifier(text, keyword) for keyword in INDIRECT_KEYWORDS
    )
    table_names = [
        name
        for name in GOLD_TABLES
        if name in model.stored
        or contains_identifier(text, name)
        or not direct_refs_only
    ]
    for name, table in zip(table_names, model.tables(*table_names), strict=True):
        table.createOrReplaceTempView(name)
    return model.spark.sql(text, args=sql_args)


def _resolve_view_name(found: re.Match) -> str:
    layer = (found["layer"] or "").lower()
    name = (found["name"] or "").lower()
    return view_name(layer, name) if name in LAYERS.get(layer, ()) else found[0]


def build_scatter(
    df: DataFrame, axes: Axes, volume: str | None = None, ties: Sequence[str] = ()
) -> DataFrame:
    """Assign rows to quadrants around the overall means, and log the number of skipped rows."""
    quadrants = assign_quadrants(df, axes, volume=volume, ties=ties)
    if skipped_count := quadrants.skipped.count():
        log.warning(
            "skipped %d rows without a finite %s and %s", skipped_count, axes.x, axes.y
        )
    return quadrants.points


def warehouse_sql(
    spark: SparkSession,
    location: str,
    text: str = PRODUCTION_BY_MATCHUP,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL against the star schema. The default query reports production by roof, divisions and position group.

    Other warehouse tables can also be referenced, e.g. ``bronze.pbp`` or ``silver.plays_quarantine``.
    """
    return run_sql(
        open_model(spark, location), text, parameters, Warehouse(spark, location)
    )


def mean_quadrants(spark: SparkSession, location: str) -> DataFrame:
    """Build scatter plot data for all plays by distance to the goal and EPA, with the longest gains drawn on top."""
    keys = ["game_id", "play_id"]
    plays = open_model(spark, location).fact_play.selectExpr(
        *keys, "yardline_100 x", "epa y", "yards_gained volume"
    )
    return build_scatter(
        plays, Axes("x", "y", invert_x=True), volume="volume", ties=keys
    )
