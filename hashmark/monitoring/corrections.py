"""Detect upstream stat corrections using the append-only snapshot history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hashmark.functions.expressions import with_column_exprs, to_aliased_columns
from hashmark.operators.changes import diff_snapshots
from hashmark.operators.lookups import lookup
from hashmark.plans.model import model_as_of, open_feeds, open_model
from hashmark.plans.players import PLAYER_SEASON_KEYS, ROLE_MEASURES, aggregate_roles
from hashmark.plans.silver import PLAYS
from hashmark.runtime import run_concurrently

# Floating-point sums over the same plays can differ by this much depending on summation order.
ROUNDING_TOLERANCE = 1e-6


def find_restated_totals(
    previous_fact: DataFrame, current_fact: DataFrame
) -> DataFrame:
    """Return the player season statistics that changed, comparing only games present in ``previous_fact``.

    Later games are excluded, so every difference comes from a correction rather than from newly played games.
    """

    def unpivot_totals(fact: DataFrame, value_col: str) -> DataFrame:
        totals = aggregate_roles(fact, PLAYER_SEASON_KEYS).unpivot(
            PLAYER_SEASON_KEYS, ROLE_MEASURES, "statistic", value_col
        )
        return totals.filter(col(value_col) != 0)

    same_games = lookup(
        current_fact,
        previous_fact.select("game_id").distinct(),
        ["game_id"],
        "left_semi",
    )
    combined = unpivot_totals(previous_fact, "value_then").unionByName(
        unpivot_totals(same_games, "value_now"), allowMissingColumns=True
    )
    agg_exprs = {
        name: f"coalesce(max({name}), 0)" for name in ("value_then", "value_now")
    }
    compared = combined.groupBy(*PLAYER_SEASON_KEYS, "statistic").agg(
        *to_aliased_columns(agg_exprs)
    )
    changed = compared.filter(
        f"value_now != value_then AND abs(value_now - value_then) > {ROUNDING_TOLERANCE}"
    )
    return with_column_exprs(changed, {"difference": "value_now - value_then"})


def play_corrections(spark: SparkSession, location: str) -> DataFrame:
    """Return the plays added, removed or changed between consecutive snapshots of a season."""
    return diff_snapshots(
        open_feeds(spark, location)(PLAYS.feed), PLAYS.spec.keys, PLAYS.spec.scope
    )


def restated_player_totals(
    spark: SparkSession, location: str, day: date = date(2026, 9, 29)
) -> DataFrame:
    """Report which player totals as of ``day`` have since been corrected, and by how much."""
    facts = run_concurrently(
        spark,
        lambda: model_as_of(spark, location, day).fact_play,
        lambda: open_model(spark, location).fact_play,
    )
    return find_restated_totals(*facts)
