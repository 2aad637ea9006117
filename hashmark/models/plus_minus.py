"""Adjusted plus-minus: each player's effect on EPA, controlling for the other players on the field."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    replace,
    split,
)

from hashmark.analytics.lineups import get_plays_with_participation
from hashmark.functions.expressions import to_aliased_columns
from hashmark.functions.numeric import is_finite
from hashmark.functions.parsing import ID_SEPARATOR
from hashmark.operators.lookups import lookup, materialize_for_broadcast
from hashmark.operators.ridge import fit_ridge_with_weights
from hashmark.plans.model import open_model
from hashmark.runtime import materialize

RIDGE_PENALTY = 500.0
TOLERANCE = 5e-4
PLAYER_KEYS = ("season", "side", "player_id")


def fit_player_effects(
    plays: DataFrame, penalty: float = RIDGE_PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Fit a ridge regression of each play's EPA, centered on the season mean, on the players of both sides.

    Plays with the same two lineups are aggregated into one weighted observation.
    """
    play_lineups = plays.selectExpr(
        "season", "offense_players AS off", "defense_players AS def", "epa"
    )
    matchups = (
        play_lineups.filter(is_finite("epa")).dropna().groupBy("season", "off", "def")
    )
    matchup_totals = _with_unique_id(
        matchups.agg(*to_aliased_columns({"weight": "count(*)", "epa": "sum(epa)"})),
        "observation",
    )
    season_means = materialize_for_broadcast(
        matchup_totals.groupBy("season").agg(expr("sum(epa) / sum(weight) AS mean_epa"))
    )

    feature_names = concat_ws(
        ID_SEPARATOR, _lineup_features("off"), _lineup_features("def")
    )
    training_cols = {
        "target": expr("epa / weight - mean_epa"),
        "features": split(feature_names, ID_SEPARATOR),
    }
    observations = lookup(matchup_totals, season_means, ["season"]).withColumns(
        training_cols
    )
    effects = fit_ridge_with_weights(observations, penalty, tolerance)

    key_cols = {
        name: split("feature", " ", len(PLAYER_KEYS))[index]
        for index, name in enumerate(PLAYER_KEYS)
    }
    key_cols["season"] = key_cols["season"].cast(play_lineups.schema["season"].dataType)
    return effects.withColumns(key_cols).selectExpr(
        *PLAYER_KEYS, "bigint(weight) AS plays", "effect"
    )


def _lineup_features(side: str) -> Column:
    """Prefix each player id in a lineup with the season and side, to build feature names without a join."""
    prefix = concat(col("season").cast("string"), lit(f" {side} "))
    return concat(
        prefix, replace(side, lit(ID_SEPARATOR), concat(lit(ID_SEPARATOR), prefix))
    )


def _with_unique_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique row id and materialize the result, so that task retries cannot reassign the ids."""
    return materialize(df.withColumn(id_col, monotonically_increasing_id()))


def adjusted_plus_minus(
    spark: SparkSession, location: str, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Estimate each player's effect on EPA per season and side. A lower defensive effect is better."""
    return fit_player_effects(
        get_plays_with_participation(open_model(spark, location)), penalty
    )
