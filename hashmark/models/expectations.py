"""Models of expected points and of win, completion and dropback probability, based only on a play's situation.

Every model is trained on all seasons except the latest and then scores every row, so the rows flagged
``is_holdout`` measure out-of-sample performance.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from hashmark.functions.expressions import with_column_exprs
from hashmark.operators.lookups import lookup
from hashmark.operators.sequences import MIN, order_within_groups
from hashmark.plans.model import open_model
from hashmark.runtime import materialize_measured

log = logging.getLogger(__name__)

PLAY = ("game_id", "play_id", "season")
VALID_SITUATION_FILTER = """
    is_scrimmage_play = 1 AND down BETWEEN 1 AND 4 AND ydstogo BETWEEN 1 AND 99 AND yardline_100 BETWEEN 1 AND 99"""
MAX_POINTS = 7
MAX_ITERATIONS = 100

# (min, max, default for null) per input. Out-of-range values are clipped. For distance, score differential,
# spread and air yards this is a modelling choice: larger values do occur, but their effect has levelled off,
# and a linear model would extrapolate it.
INPUT_RANGES = {
    "down": (1, 4, 1),
    "ydstogo": (1, 30, 10),
    "yardline_100": (1, 99, 50),
    "qtr": (1, 5, 2),
    "half_seconds_remaining": (0, 1800, 900),
    "game_seconds_remaining": (0, 3600, 1800),
    "score_differential": (-35, 35, 0),
    "posteam_timeouts_remaining": (0, 3, 3),
    "defteam_timeouts_remaining": (0, 3, 3),
    "own_spread": (-30, 30, 0),
    "is_home": (0, 1, 0),
    "air_yards": (-10, 60, 8),
    "shotgun": (0, 1, 0),
    "qb_hit": (0, 1, 0),
}
DOWN_AND_DISTANCE_FEATURES = (
    "int(down = 2)",
    "int(down = 3)",
    "int(down = 4)",
    "ln(ydstogo)",
    "int(down >= 3) * ln(ydstogo)",
)


@dataclass(frozen=True)
class GlmSpec:
    """A generalised linear model of ``label``. Its ``features`` are SQL expressions over the cleaned ``inputs``.

    The L2 penalty is ``prior_plays`` divided by the training row count, so it weakens as the training set grows.
    """

    label: str
    estimate: str
    inputs: Sequence[str]
    features: Sequence[str]
    is_probability: bool = True
    prior_plays: int = 5


EXPECTED_POINTS = GlmSpec(
    "next_score",
    "expected_points",
    ["down", "ydstogo", "yardline_100", "half_seconds_remaining"],
    [
        *DOWN_AND_DISTANCE_FEATURES,
        "yardline_100",
        "sqrt(yardline_100)",
        "exp(-half_seconds_remaining / 90)",
        "exp(-half_seconds_remaining / 90) * yardline_100",
    ],
    is_probability=False,
)
WIN_PROBABILITY = GlmSpec(
    "won",
    "win_probability",
    [
        "score_differential",
        "game_seconds_remaining",
        "down",
        "ydstogo",
        "yardline_100",
        "own_spread",
        "is_home",
    ],
    [
        "score_differential / sqrt(game_seconds_remaining + 60)",
        "(75 - yardline_100) / sqrt(game_seconds_remaining + 60)",
        "down * ln(1 + ydstogo) / sqrt(game_seconds_remaining + 60)",
        "own_spread * sqrt(game_seconds_remaining)",
        "is_home * sqrt(game_seconds_remaining)",
    ],
    # All plays in a game share one outcome, so the effective sample size is far smaller than the play count.
    prior_plays=300,
)
COMPLETION = GlmSpec(
    "complete_pass",
    "completion_probability",
    ["air_yards", "down", "yardline_100", "shotgun", "qb_hit"],
    [
        "air_yards",
        "greatest(air_yards - 15, 0)",
        "int(down >= 3)",
        "int(yardline_100 <= 20)",
        "shotgun",
        "qb_hit",
    ],
)
PASS_TENDENCY = GlmSpec(
    "pass",
    "pass_probability",
    [
        "down",
        "ydstogo",
        "yardline_100",
        "qtr",
        "half_seconds_remaining",
        "score_differential",
    ],
    [
        *DOWN_AND_DISTANCE_FEATURES,
        "yardline_100",
        "score_differential",
        "int(qtr >= 4) * sign(score_differential)",
        "int(half_seconds_remaining <= 120)",
    ],
)

POINTS_SCORED = """
    CASE WHEN touchdown = 1 THEN 7
         WHEN safety = 1 THEN 2
         WHEN field_goal_attempt = 1 AND posteam_score_post > posteam_score THEN 3 END"""
SCORING_TEAM = "if(return_touchdown = 1 OR safety = 1, defteam, posteam)"


def fit_and_score(
    plays: DataFrame, spec: GlmSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Return play keys, ``keep`` columns, label, ``is_holdout`` and the prediction (null without training data)."""
    input_exprs = []
    for name in spec.inputs:
        lower, upper, default = INPUT_RANGES[name]
        input_exprs.append(
            f"least(greatest(coalesce({name}, {default}), {lower}), {upper}) AS {name}"
        )
    output_cols = [*PLAY, *keep, spec.label]
    range_exprs = {"first": "min(season)", "last": "max(season)"}
    df, season_range = materialize_measured(
        plays.selectExpr(*output_cols, *input_exprs), range_exprs
    )

    is_holdout = col("season").eqNullSafe(season_range["last"])
    prediction_sql = (
        "double(NULL)"
        if season_range["first"] == season_range["last"]
        else _fit(df.filter(~is_holdout), spec)
    )
    return df.select(
        *output_cols,
        is_holdout.alias("is_holdout"),
        expr(prediction_sql).alias(spec.estimate),
    )


def _fit(train_df: DataFrame, spec: GlmSpec) -> str:
    """Fit with MLlib and return the prediction as a SQL expression, so that scoring stays in Spark codegen."""
    features = expr(
        f"array({', '.join(f'double({feature})' for feature in spec.features)})"
    )
    examples = train_df.select(
        col(spec.label).alias("label"), array_to_vector(features).alias("features")
    )
    penalty = spec.prior_plays / train_df.count()
    if spec.is_probability:
        fitted = LogisticRegression(
            family="binomial", regParam=penalty, tol=1e-5, maxIter=MAX_ITERATIONS
        ).fit(examples)
        if fitted.summary.totalIterations >= MAX_ITERATIONS:
            log.warning(
                "the model of %s had not converged after %d iterations",
                spec.label,
                MAX_ITERATIONS,
            )
    else:
        fitted = LinearRegression(solver="normal", regParam=penalty).fit(examples)

    terms = zip(fitted.coefficients.toArray().tolist(), spec.features, strict=True)
    margin = " + ".join(
        [
            f"double('{fitted.intercept}')",
            *(f"{weight}D * ({feature})" for weight, feature in terms),
        ]
    )
    if spec.is_probability:
        return f"1 / (1 + exp(-({margin})))"
    return f"least(greatest({margin}, -{MAX_POINTS}), {MAX_POINTS})"


def with_next_score(fact: DataFrame) -> DataFrame:
    """Keep plays with a valid situation and offense, and add the half's ``next_score``, signed for that offense."""
    half_expr = (
        "CASE WHEN qtr IN (1, 2) THEN 1 WHEN qtr IN (3, 4) THEN 2 ELSE 3 END AS half"
    )
    score_expr = f"if(({POINTS_SCORED}) IS NULL OR {SCORING_TEAM} IS NULL, NULL, struct(play_id, {POINTS_SCORED} AS points, {SCORING_TEAM} AS scorer))"
    eligible_expr = f"{VALID_SITUATION_FILTER} AND posteam IS NOT NULL AS wanted"
    plays = fact.selectExpr(
        *PLAY,
        *EXPECTED_POINTS.inputs,
        "posteam",
        half_expr,
        f"{score_expr} AS score",
        eligible_expr,
    )

    reverse_ordered = order_within_groups(
        plays.filter("wanted OR score IS NOT NULL"),
        ["game_id", "half"],
        [desc("play_id")],
    )
    eligible_plays = reverse_ordered.running(
        MIN, {"upcoming": col("score")}
    ).rows.filter("wanted")
    return with_column_exprs(
        eligible_plays,
        {
            "next_score": "coalesce(if(upcoming.scorer = posteam, 1, -1) * upcoming.points, 0)"
        },
    )


def with_game_outcome(fact: DataFrame, dim_game: DataFrame) -> DataFrame:
    """Keep plays with a valid situation in games that have a winner, and add whether the offense ``won``."""
    decided_games = dim_game.filter("home_score != away_score").selectExpr(
        "game_id",
        "home_team_id AS host",
        "away_team_id AS visitor",
        "if(home_score > away_score, home_team_id, away_team_id) AS winner",
        "spread_line AS home_spread",
    )
    plays = lookup(
        fact.filter(VALID_SITUATION_FILTER), decided_games, ["game_id"], "inner"
    )
    offense_exprs = {
        "won": "int(posteam_team_id <=> winner)",
        "is_home": "int(posteam_team_id <=> host)",
        "own_spread": "if(posteam_team_id = host, home_spread, -home_spread)",
    }
    return with_column_exprs(
        plays.filter("posteam_team_id IN (host, visitor)"), offense_exprs
    )


def expected_points_model(spark: SparkSession, location: str) -> DataFrame:
    """Predict expected points from each play's situation, as an independent check on the source's values."""
    return fit_and_score(
        with_next_score(open_model(spark, location).fact_play), EXPECTED_POINTS
    )


def win_probability_model(spark: SparkSession, location: str) -> DataFrame:
    """Predict the offense's win probability before each play. Unlike the source's, it is always within [0, 1]."""
    fact, dim_game = open_model(spark, location).tables("fact_play", "dim_game")
    return fit_and_score(with_game_outcome(fact, dim_game), WIN_PROBABILITY)


def completion_model(spark: SparkSession, location: str) -> DataFrame:
    """Predict each pass attempt's completion probability and add completion percentage over expected (CPOE)."""
    pass_attempts = open_model(spark, location).fact_play.filter(f"""
        {VALID_SITUATION_FILTER} AND play_type = 'pass' AND sack = 0 AND complete_pass IN (0, 1)
        AND receiver_player_id IS NOT NULL AND air_yards IS NOT NULL""")
    scored = fit_and_score(pass_attempts, COMPLETION, keep=["passer_player_id"])
    return with_column_exprs(
        scored, {"over_expected": "100 * (complete_pass - completion_probability)"}
    )


def pass_tendency_model(spark: SparkSession, location: str) -> DataFrame:
    """Predict the dropback probability in each situation, as a baseline for a team's pass rate."""
    plays = open_model(spark, location).fact_play.filter(
        f"{VALID_SITUATION_FILTER} AND pass IN (0, 1)"
    )
    scored = fit_and_score(plays, PASS_TENDENCY, keep=["posteam_team_id"])
    return with_column_exprs(scored, {"over_expected": "pass - pass_probability"})
