"""Participation analytics: snap counts, on/off splits, personnel groupings and frequent lineups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from hashmark.functions.expressions import with_column_exprs, to_aliased_columns
from hashmark.functions.numeric import is_finite
from hashmark.functions.parsing import ID_SEPARATOR
from hashmark.operators.lookups import (
    lookup,
    with_group_totals,
    materialize_for_broadcast,
)
from hashmark.plans.model import Model, open_model
from hashmark.plans.star import filter_scrimmage_plays
from hashmark.runtime import materialize, run_concurrently

FULL_LINEUP_SIZE = 11
MIN_LINEUP_SHARE = 0.05
EXPLODE_UNITS_SQL = """
    inline(array(struct('off' AS side, posteam_team_id AS team_id, offense_players AS lineup),
                 struct('def' AS side, defteam_team_id AS team_id, defense_players AS lineup)))"""
PERSONNEL_METRICS = {
    "pass_rate": "sum(pass) / count(*)",
    "epa_per_play": "sum(epa) / count(*)",
    "success_rate": "sum(success) / count(*)",
    "mean_box": "avg(defenders_in_box)",
    "pressure_rate": "avg(int(was_pressure))",
}


def get_plays_with_participation(model: Model) -> DataFrame:
    """Inner-join scrimmage plays to their participation data."""
    fact_play, participation = model.tables("fact_play", "participation")
    # Use a sort-merge join: both sides have one row per play, even if their compressed size suggests a broadcast.
    return (
        filter_scrimmage_plays(fact_play)
        .hint("merge")
        .join(participation.drop("season", "ingest_date"), ["game_id", "play_id"])
    )


def _appearances(plays: DataFrame) -> DataFrame:
    """Explode to one row per play, side and listed player, plus a unit-level row with a null ``player_id``.

    This lets a single aggregation compute both player and unit totals.
    """
    units = plays.selectExpr("*", EXPLODE_UNITS_SQL).filter(
        "team_id IS NOT NULL AND lineup IS NOT NULL"
    )
    return units.selectExpr(
        "*",
        f"explode(array_append(split(lineup, '{ID_SEPARATOR}'), NULL)) AS player_id",
    )


def _with_unit_totals(
    totals: DataFrame, unit_keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the player rows of aggregated ``_appearances``, with unit totals joined as ``team_<name>``."""
    totals = materialize(totals)
    unit_totals = totals.filter("player_id IS NULL").selectExpr(
        *unit_keys, *(f"{name} AS team_{name}" for name in measures)
    )
    return lookup(
        totals.filter("player_id IS NOT NULL"),
        materialize_for_broadcast(unit_totals),
        unit_keys,
        nulls_match=True,
    )


def count_snaps(plays: DataFrame, dim_player: DataFrame) -> DataFrame:
    """Count each player's games and snaps by team and side, and compute their share of the unit's snaps."""
    unit_keys = ["season", "season_type", "team_id", "side"]
    count_aggs = to_aliased_columns(
        {"games": "count(DISTINCT game_id)", "snaps": "count(*)"}
    )
    # Partition by game so partial aggregation keeps one count per player and game, not nearly one per appearance.
    rebalanced = plays.hint("rebalance", "game_id")
    snaps = _with_unit_totals(
        _appearances(rebalanced).groupBy(*unit_keys, "player_id").agg(*count_aggs),
        unit_keys,
        ["snaps"],
    )
    enriched = lookup(
        snaps, dim_player.select("player_id", "player_name", "position"), ["player_id"]
    )
    share_expr = "snaps / team_snaps AS snap_share"
    return enriched.selectExpr(
        *unit_keys,
        "player_id",
        "player_name",
        "position",
        "games",
        "snaps",
        "team_snaps",
        share_expr,
    )


def compute_on_off_splits(plays: DataFrame) -> DataFrame:
    """Compute a unit's mean EPA with and without each player. Off-field totals are unit minus player totals."""
    unit_keys = ["season", "team_id", "side"]
    grouped = _appearances(plays.filter(is_finite("epa"))).groupBy(
        *unit_keys, "player_id"
    )
    totals = _with_unit_totals(
        grouped.agg(*to_aliased_columns({"plays": "count(*)", "epa": "sum(epa)"})),
        unit_keys,
        ["plays", "epa"],
    )
    split_exprs = {
        "plays_with": "plays",
        "plays_without": "team_plays - plays",
        "epa_with": "epa / plays",
        "epa_without": "try_divide(team_epa - epa, team_plays - plays)",
    }
    return with_column_exprs(
        totals.select(*unit_keys, "player_id", *to_aliased_columns(split_exprs)),
        {"epa_difference": "epa_with - epa_without"},
    )


def compute_personnel_usage(plays: DataFrame) -> DataFrame:
    """Compute usage and efficiency by season, offense and personnel grouping."""
    team_keys = ["season", "team_id"]
    group_columns = to_aliased_columns(
        {
            "team_id": "posteam_team_id",
            "offense_personnel": "coalesce(offense_personnel, 'unknown')",
        }
    )
    grouped = plays.filter("posteam_team_id IS NOT NULL").groupBy(
        "season", *group_columns
    )
    personnel_stats = materialize(
        grouped.agg(*to_aliased_columns({"plays": "count(*)", **PERSONNEL_METRICS}))
    )
    with_team_totals = with_group_totals(
        personnel_stats, team_keys, {"team_plays": "sum(plays)"}
    )
    usage_expr = "plays / team_plays AS usage_rate"
    return with_team_totals.selectExpr(
        *team_keys, "offense_personnel", "plays", usage_expr, *PERSONNEL_METRICS
    )


def find_frequent_lineups(
    participation: DataFrame, least_share: float = MIN_LINEUP_SHARE
) -> DataFrame:
    """Find full offensive lineups used on at least ``least_share`` of a team's full-lineup plays in a season.

    Counts are exact. They are partially aggregated before the shuffle, so a sketch would offer no savings.
    """
    team_keys = ["season", "possession_team"]
    offenses = participation.filter("possession_team IS NOT NULL").withColumnRenamed(
        "offense_players", "lineup"
    )
    lineup_counts = offenses.groupBy(*team_keys, "lineup").agg(
        count_if(col("n_offense") == FULL_LINEUP_SIZE).alias("plays")
    )
    full_lineups = materialize(lineup_counts.filter("plays > 0"))
    with_team_totals = with_group_totals(
        full_lineups, team_keys, {"team_plays": "sum(plays)"}
    )
    frequent = with_team_totals.filter(col("plays") / col("team_plays") >= least_share)
    return frequent.select(*team_keys, "lineup", "team_plays", "plays")


def snap_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return each player's offensive and defensive scrimmage snap counts."""
    model = open_model(spark, location)
    return count_snaps(
        *run_concurrently(
            spark, lambda: get_plays_with_participation(model), lambda: model.dim_player
        )
    )


def on_off_epa(spark: SparkSession, location: str) -> DataFrame:
    """Return each unit's EPA per play with each player on and off the field."""
    return compute_on_off_splits(
        get_plays_with_participation(open_model(spark, location))
    )


def personnel_efficiency(spark: SparkSession, location: str) -> DataFrame:
    """Return each offense's usage rate, pass rate and efficiency by personnel grouping."""
    return compute_personnel_usage(
        get_plays_with_participation(open_model(spark, location))
    )


def frequent_lineups(
    spark: SparkSession, location: str, least_share: float = MIN_LINEUP_SHARE
) -> DataFrame:
    """Return each offense's most frequent eleven-player lineups per season."""
    return find_frequent_lineups(open_model(spark, location).participation, least_share)
