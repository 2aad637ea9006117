"""Team statistics by game and season, aggregated from scrimmage plays.

EPA is always signed from the offense's perspective, so lower is better for a defense.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.expressions import (
    with_column_exprs,
    to_aliased_columns,
    ratio_exprs,
    sum_exprs,
)
from hashmark.operators.lookups import lookup, translate
from hashmark.plans.star import GAME_KEYS, filter_scrimmage_plays

SIDES = ("off", "def")
EXPLODE_SIDES = "inline(array(struct('off', posteam_team_id AS id), struct('def', defteam_team_id AS id)))"
TEAM_LABELS = (
    "team_abbr",
    "team_name",
    "team_conf",
    "team_division",
    "team_color",
    "team_logo_espn",
)

# SQL expression for one scrimmage play's contribution to each measure.
PLAY_MEASURES = {
    "plays": "1",
    "dropbacks": "pass",
    "rushes": "rush",
    "epa": "epa",
    "successes": "success",
    "pass_epa": "if(pass = 1, epa, 0)",
    "rush_epa": "if(rush = 1, epa, 0)",
    "pass_successes": "if(pass = 1, success, 0)",
    "rush_successes": "if(rush = 1, success, 0)",
    "yards": "yards_gained",
    "pass_yards": "if(pass = 1, yards_gained, 0)",
    "rush_yards": "if(rush = 1, yards_gained, 0)",
    "explosives": "is_explosive",
    "turnovers": "coalesce(interception, 0) + coalesce(fumble_lost, 0)",
    "sacks": "sack",
    "first_downs": "first_down",
    "third_downs": "int(third_down_converted) + third_down_failed",
    "third_down_conversions": "third_down_converted",
}
# Maps each output column to its (side, measure). Turnovers forced by the defense are named takeaways.
SIDE_MEASURES = {
    f"{side}_{measure}".replace("def_turnovers", "def_takeaways"): (side, measure)
    for side in SIDES
    for measure in PLAY_MEASURES
}

# A team that cannot be matched to the home team is treated as the away team.
TEAM_PERSPECTIVE_COLUMNS = {
    "is_home": "team_id = home_team_id",
    "opponent_team_id": "if(team_id = home_team_id, away_team_id, home_team_id)",
    "points_for": "if(team_id = home_team_id, home_score, away_score)",
    "points_against": "if(team_id = home_team_id, away_score, home_score)",
}
WIN_LOSS_MEASURES = {
    "wins": "int(points_for > points_against)",
    "losses": "int(points_for < points_against)",
    "ties": "int(points_for = points_against)",
}
ADDITIVE_MEASURES = (*SIDE_MEASURES, "points_for", "points_against", *WIN_LOSS_MEASURES)

SIDE_RATES = {
    "epa_per_play": ("epa", "plays"),
    "success_rate": ("successes", "plays"),
    "pass_epa_per_play": ("pass_epa", "dropbacks"),
    "rush_epa_per_play": ("rush_epa", "rushes"),
    "yards_per_play": ("yards", "plays"),
    "pass_rate": ("dropbacks", "plays"),
    "explosive_rate": ("explosives", "plays"),
    "third_down_rate": ("third_down_conversions", "third_downs"),
}
# Pass rate reflects offensive play calling, so it is omitted for the defense.
RATES = ratio_exprs(
    {
        f"{side}_{rate}": (f"{side}_{numerator}", f"{side}_{denominator}")
        for side in SIDES
        for rate, (numerator, denominator) in SIDE_RATES.items()
        if (side, rate) != ("def", "pass_rate")
    }
)
MARGINS = {
    "point_differential": "try_subtract(points_for, points_against)",
    "turnover_margin": "def_takeaways - off_turnovers",
}
PER_GAME_RATES = ratio_exprs(
    {
        f"{total}_per_game": (total, "games")
        for total in ("off_yards", "def_yards", "points_for", "points_against")
    }
)


def _aggregate_matchups(fact: DataFrame) -> DataFrame:
    """Aggregate plays by game and offense/defense pair, then explode into one row per side.

    Aggregating before the explode means each play is read and summed only once.
    """
    measures = to_aliased_columns(
        {measure: f"sum({expr})" for measure, expr in PLAY_MEASURES.items()}
    )
    matchups = (
        filter_scrimmage_plays(fact)
        .groupBy(*GAME_KEYS, "posteam_team_id", "defteam_team_id")
        .agg(*measures)
    )
    return matchups.selectExpr("*", f"{EXPLODE_SIDES} AS (side, team_id)")


def aggregate_by_side(fact: DataFrame) -> DataFrame:
    """Aggregate the measures by game, team and ``side`` (offense or defense)."""
    return (
        _aggregate_matchups(fact)
        .groupBy(*GAME_KEYS, "side", "team_id")
        .agg(*to_aliased_columns(sum_exprs(PLAY_MEASURES)))
    )


def game_totals(fact: DataFrame) -> DataFrame:
    """Return one row per team and game with its ``off_`` and ``def_`` measures.

    Offense and defense rows with a null team or season type cannot be matched, so they stay separate.
    """
    unpaired_side = F.expr(
        "if(team_id IS NULL OR season_type IS NULL, side, NULL) AS unpaired_side"
    )
    measures = {
        name: f"sum(if(side = '{side}', {measure}, NULL))"
        for name, (side, measure) in SIDE_MEASURES.items()
    }
    by_team = _aggregate_matchups(fact).groupBy(*GAME_KEYS, "team_id", unpaired_side)
    return by_team.agg(*to_aliased_columns(measures)).drop("unpaired_side")


def with_outcome(team_games: DataFrame, dim_game: DataFrame) -> DataFrame:
    """Add each game's date, opponent and result from the team's perspective."""
    score_columns = ["home_team_id", "away_team_id", "home_score", "away_score"]
    with_scores = lookup(
        team_games,
        dim_game.select("game_id", "gameday", "is_completed", *score_columns),
        ["game_id"],
    )
    return with_column_exprs(
        with_column_exprs(with_scores, TEAM_PERSPECTIVE_COLUMNS), WIN_LOSS_MEASURES
    ).drop(*score_columns)


def game_results(dim_game: DataFrame) -> DataFrame:
    """Return one row per team and completed game, with point ``margin`` and ``score`` (win 1, tie 0.5, loss 0)."""
    unpivot_expr = """
        stack(2, home_team_id, away_team_id, bigint(home_score) - away_score,
                 away_team_id, home_team_id, bigint(away_score) - home_score) AS (team_id, opponent_team_id, margin)"""
    results = dim_game.filter("is_completed").selectExpr("season", "week", unpivot_expr)
    return with_column_exprs(results, {"score": "(sign(margin) + 1) / 2"})


def build_game_statistics(team_games: DataFrame, dim_team: DataFrame) -> DataFrame:
    """Enrich game totals with rates, margins, the opponent's abbreviation and team labels."""
    with_rates = with_column_exprs(team_games, {**RATES, **MARGINS})
    with_opponent = translate(
        with_rates,
        dim_team,
        "team_id",
        "team_abbr",
        {"opponent_team_id": "opponent_team_abbr"},
    )
    return _with_labels(with_opponent, dim_team)


def aggregate_sides_by_season(team_games: DataFrame) -> DataFrame:
    """Compute the part of ``build_season_statistics`` that needs no schedule: games, and per-side totals and rates."""
    return with_column_exprs(_aggregate_seasons(team_games, SIDE_MEASURES), RATES)


def build_season_statistics(team_games: DataFrame, dim_team: DataFrame) -> DataFrame:
    """Build season totals with rates, margins, per-game averages and team labels."""
    totals = _aggregate_seasons(team_games, ADDITIVE_MEASURES)
    return _with_labels(
        with_column_exprs(totals, {**RATES, **MARGINS, **PER_GAME_RATES}), dim_team
    )


def _aggregate_seasons(team_games: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Aggregate by team, season and season type. ``games`` counts games with plays, even if they have no score."""
    agg_exprs = {"games": "count(DISTINCT game_id)", **sum_exprs(measures)}
    return team_games.groupBy("season", "season_type", "team_id").agg(
        *to_aliased_columns(agg_exprs)
    )


def _with_labels(df: DataFrame, dim_team: DataFrame) -> DataFrame:
    return lookup(df, dim_team.select("team_id", *TEAM_LABELS), ["team_id"])
