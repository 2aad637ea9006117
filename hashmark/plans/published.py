"""Query functions for the gold tables, each taking ``(spark, location)``.

Intermediate measures and rarely used source columns are dropped from the widest tables.
Use ``open_model(spark, location)`` to access all columns.
"""

from pyspark.sql import DataFrame, SparkSession

from hashmark.plans import players, silver, star, teams
from hashmark.plans.model import open_model

PLAYER_DETAIL_COLUMNS = (
    "passing_first_downs",
    "rushing_first_downs",
    "receiving_first_downs",
)
TEAM_DETAIL_COLUMNS = [
    f"{side}_{measure}"
    for side in teams.SIDES
    for measure in "successes pass_epa rush_epa pass_successes rush_successes yards explosives".split()
] + ["off_third_down_conversions", "def_third_down_conversions"]


def dim_team(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per franchise, with the abbreviation used in the play data."""
    return open_model(spark, location).dim_team


def dim_player(spark: SparkSession, location: str) -> DataFrame:
    """Return the name, position, headshot, biography and draft details of every known player."""
    return open_model(spark, location).dim_player


def dim_game(spark: SparkSession, location: str) -> DataFrame:
    """Return the teams, scores, kickoff, venue, weather and betting lines of every played or scheduled game."""
    return open_model(spark, location).dim_game


def fact_play(spark: SparkSession, location: str) -> DataFrame:
    """Return all validated plays with their scrimmage and explosive flags."""
    fact_df = open_model(spark, location).fact_play
    return fact_df.select(
        *silver.MAIN_CLEAN_PLAY_COLUMNS, *star.PLAY_CLASS_CONDITIONS
    ).drop("drive_time_of_possession")


def passing_by_game(spark: SparkSession, location: str) -> DataFrame:
    """Return additive passing measures per player and game, including sacks and spikes."""
    return players.aggregate_role_by_game(
        open_model(spark, location).fact_play, players.PASSING
    )


def rushing_by_game(spark: SparkSession, location: str) -> DataFrame:
    """Return additive rushing measures per player and game, including scrambles and kneels."""
    return players.aggregate_role_by_game(
        open_model(spark, location).fact_play, players.RUSHING
    )


def receiving_by_game(spark: SparkSession, location: str) -> DataFrame:
    """Return additive receiving measures per player and game, across all targets."""
    return players.aggregate_role_by_game(
        open_model(spark, location).fact_play, players.RECEIVING
    )


def team_targets_by_game(spark: SparkSession, location: str) -> DataFrame:
    """Return each offense's targets and air yards per game, the denominators for player shares."""
    return players.aggregate_team_volume(open_model(spark, location).fact_play)


def agg_player_game(spark: SparkSession, location: str) -> DataFrame:
    """Return passing, rushing and receiving totals, team shares and rates per player and game."""
    return open_model(spark, location).agg_player_game.drop(
        *PLAYER_DETAIL_COLUMNS, "headshot_url"
    )


def agg_player_season(spark: SparkSession, location: str) -> DataFrame:
    """Return the game count, latest team, totals and rates per player, season and season type."""
    return open_model(spark, location).agg_player_season.drop(*PLAYER_DETAIL_COLUMNS)


def agg_qb_season(spark: SparkSession, location: str) -> DataFrame:
    """Return season passing and rushing statistics for quarterbacks."""
    return open_model(spark, location).agg_qb_season


def agg_rb_season(spark: SparkSession, location: str) -> DataFrame:
    """Return season rushing and receiving statistics for running backs."""
    return open_model(spark, location).agg_rb_season


def agg_wr_te_season(spark: SparkSession, location: str) -> DataFrame:
    """Return season targets, shares and efficiency for wide receivers and tight ends."""
    return open_model(spark, location).agg_wr_te_season


def side_by_game(spark: SparkSession, location: str) -> DataFrame:
    """Return additive scrimmage measures per team and game, with separate rows for offense and defense."""
    return teams.aggregate_by_side(open_model(spark, location).fact_play)


def agg_team_game(spark: SparkSession, location: str) -> DataFrame:
    """Return offensive and defensive totals, the result and rates per team and game."""
    return open_model(spark, location).agg_team_game.drop(*TEAM_DETAIL_COLUMNS)


def agg_team_season(spark: SparkSession, location: str) -> DataFrame:
    """Return totals, win-loss record, margins and rates per team, season and season type."""
    return open_model(spark, location).agg_team_season.drop(*TEAM_DETAIL_COLUMNS)
