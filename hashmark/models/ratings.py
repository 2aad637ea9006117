"""Team strength: opponent-adjusted efficiency, and Elo ratings from game results.

Both iterate over all seasons at once, storing the ratings in a table with one row per team and season.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hashmark.functions.expressions import to_aliased_columns, sum_exprs
from hashmark.functions.numeric import is_finite
from hashmark.operators.lookups import lookup, materialize_for_broadcast
from hashmark.plans.model import open_model
from hashmark.plans.star import REGULAR_SEASON, filter_scrimmage_plays
from hashmark.plans.teams import game_results
from hashmark.runtime import (
    RollingCopy,
    broadcast_if_small,
    literal_table,
    materialize,
    materialize_measured,
)

TEAM_KEYS = ("season", "team_id")

ADJUSTMENT_ITERATIONS = 20
# Effects are shrunk toward zero by a prior equivalent to this many league-average plays.
PRIOR_PLAYS = 100
CHECKPOINT_INTERVAL = 4

STARTING_RATING = 1500.0
RATING_SCALE = 400
ELO_K_FACTOR = 20


def adjust_for_opponents(
    fact: DataFrame, sweeps: int = ADJUSTMENT_ITERATIONS
) -> DataFrame:
    """Estimate each team's offensive and defensive effect on EPA per play for each regular season.

    Each iteration refits all offenses against the current defenses, then all defenses against those offenses.
    Plays are pre-aggregated by matchup, so the iterations never rescan play-level data.
    """
    if sweeps < 1:
        raise ValueError("sweeps must be at least 1")
    plays = filter_scrimmage_plays(fact).filter(REGULAR_SEASON).filter(is_finite("epa"))
    play_epa = plays.selectExpr(
        "season", "posteam_team_id AS off", "defteam_team_id AS def", "epa"
    ).dropna()
    totals = materialize(
        play_epa.groupBy("season", "off", "def").agg(
            *to_aliased_columns({"plays": "count(*)", "epa": "sum(epa)"})
        )
    )
    season_means = materialize_for_broadcast(
        totals.groupBy("season").agg(expr("sum(epa) / sum(plays) AS mean_epa"))
    )
    matchups = materialize(
        lookup(totals, season_means, ["season"]).selectExpr(
            "*", "epa - plays * mean_epa AS surplus"
        )
    )
    team_count = (
        totals.selectExpr("season", "explode(array(off, def))").distinct().count()
    )

    def refit(side: str, other_side: str, opponents: DataFrame) -> DataFrame:
        opponent_effects = broadcast_if_small(
            opponents.select(*TEAM_KEYS, "effect"), team_count
        )
        joined = lookup(
            matchups, opponent_effects, {"season": "season", other_side: "team_id"}
        )
        effect_expr = (
            f"sum(surplus - plays * coalesce(effect, 0)) / (sum(plays) + {PRIOR_PLAYS})"
        )
        by_team = joined.groupBy("season", col(side).alias("team_id"))
        return by_team.agg(
            *to_aliased_columns({"plays": "sum(plays)", "effect": effect_expr})
        )

    defenses = literal_table(
        fact.sparkSession, [], "season int, team_id string, effect double"
    )
    checkpoint = RollingCopy(fact.sparkSession)
    for remaining in reversed(range(sweeps)):
        offenses = refit("off", "def", defenses)
        if remaining % CHECKPOINT_INTERVAL == 0:
            offenses, _ = checkpoint.store(offenses)
        defenses = refit("def", "off", offenses)

    effects = offenses.toDF(*TEAM_KEYS, "off_plays", "off_effect").unionByName(
        defenses.toDF(*TEAM_KEYS, "def_plays", "def_effect"), allowMissingColumns=True
    )
    merged = lookup(
        effects.fillna(0)
        .groupBy(*TEAM_KEYS)
        .agg(*to_aliased_columns(sum_exprs(effects.columns[len(TEAM_KEYS) :]))),
        season_means,
        ["season"],
    )
    return merged.select(
        *TEAM_KEYS, "off_plays", "def_plays", "mean_epa", "off_effect", "def_effect"
    )


def compute_weekly_elo(dim_game: DataFrame, step: float = ELO_K_FACTOR) -> DataFrame:
    """Compute each team's Elo rating before and after every week in which it played. Ratings reset each season.

    All games in a week use the ratings from the start of that week, so their order does not matter.
    """
    games = (
        game_results(dim_game)
        .filter("team_id != opponent_team_id")
        .sortWithinPartitions("week")
    )
    results, metrics = materialize_measured(
        games, {"weeks": "sort_array(collect_set(week))"}
    )

    schema = "season int, week int, team_id string, games long, rating_before double, rating_after double"
    weekly_ratings = [literal_table(dim_game.sparkSession, [], schema)]
    for week in metrics["weeks"]:
        weekly_ratings.append(
            materialize(
                _update_ratings(
                    weekly_ratings[-1], results.filter(f"week = {week}"), week, step
                )
            )
        )
    return reduce(DataFrame.union, weekly_ratings).filter("games > 0")


def _update_ratings(
    previous_ratings: DataFrame, results: DataFrame, week: int, step: float
) -> DataFrame:
    """Apply one week's results and return ratings for all teams seen so far. Idle teams have zero ``games``."""
    ratings = previous_ratings.selectExpr(*TEAM_KEYS, "rating_after AS rating")
    opponent_ratings = ratings.toDF("season", "opponent_team_id", "opposition")
    joined = lookup(
        lookup(results, ratings, TEAM_KEYS),
        opponent_ratings,
        ["season", "opponent_team_id"],
    )
    team_elo, opponent_elo = (
        f"coalesce({rating}, {STARTING_RATING}D)" for rating in ("rating", "opposition")
    )
    expected_score = (
        f"1 / (1 + pow(10, ({opponent_elo} - {team_elo}) / {RATING_SCALE}))"
    )
    residuals = joined.selectExpr(
        *TEAM_KEYS, f"{team_elo} AS rating", f"score - {expected_score} AS surprise"
    )
    agg_exprs = {
        "games": "count(surprise)",
        "rating_before": "max(rating)",
        "rating_after": f"max(rating) + {step}D * coalesce(avg(surprise), 0)",
    }
    updated = (
        residuals.union(ratings.selectExpr("*", "NULL"))
        .groupBy(*TEAM_KEYS)
        .agg(*to_aliased_columns(agg_exprs))
    )
    return updated.selectExpr("season", f"{week} AS week", "team_id", *agg_exprs)


def opponent_adjusted_epa(
    spark: SparkSession, location: str, sweeps: int = ADJUSTMENT_ITERATIONS
) -> DataFrame:
    """Compute opponent-adjusted offensive and defensive efficiency. A lower defensive effect is better."""
    return adjust_for_opponents(open_model(spark, location).fact_play, sweeps)


def elo_ratings(
    spark: SparkSession, location: str, step: float = ELO_K_FACTOR
) -> DataFrame:
    """Compute weekly Elo ratings per franchise. Beating a stronger opponent earns more rating points."""
    return compute_weekly_elo(open_model(spark, location).dim_game, step)
