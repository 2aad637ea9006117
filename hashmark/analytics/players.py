"""Player analytics: leaderboards, career totals, franchise stints, weekly qualification and teammate networks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    expr,
    lead,
    struct,
    zeroifnull,
)

from hashmark.functions.expressions import (
    with_column_exprs,
    to_aliased_columns,
    sum_exprs,
)
from hashmark.operators.components import connected_components
from hashmark.operators.lookups import (
    lookup,
    with_group_totals,
    materialize_for_broadcast,
)
from hashmark.operators.sequences import MAX, SUM, order_within_groups
from hashmark.plans import players
from hashmark.plans.model import open_model
from hashmark.plans.star import REGULAR_SEASON
from hashmark.reports.standing import POOLS
from hashmark.runtime import materialize

LEADER_CATEGORIES = ("passing_yards", "rushing_yards", "receiving_yards", "total_tds")
LEADERBOARD_SIZE = 10
CAREER_SPAN_AGGS = {
    "first_season": "min(season)",
    "last_season": "max(season)",
    "seasons": "count(DISTINCT season)",
    "games": "count(DISTINCT game_id)",
    "franchises": "count(DISTINCT team_id)",
}
STINT_METRICS = ("scrimmage_yards", "total_epa")
STINT_SPAN_AGGS = {
    "first_season": "min(season)",
    "first_week": "min(struct(season, week)).week",
    "last_season": "max(season)",
    "last_week": "max(struct(season, week)).week",
    "games": "count(DISTINCT game_id)",
}


def rank_season_leaders(
    player_seasons: DataFrame, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return players ranked in the top ``size`` per regular season and category. Ties share a rank and are kept.

    The window ranks distinct values rather than players, so any number of tied players adds only one row to it.
    """
    leaderboard_keys = ["season", "category"]
    regular_seasons = player_seasons.filter(REGULAR_SEASON)
    stats = regular_seasons.unpivot(
        ["season", "player_id", "team_id"], LEADER_CATEGORIES, "category", "stat_value"
    )
    entries = materialize(stats.filter("stat_value > 0"))
    preceding_window = (
        Window.partitionBy(leaderboard_keys)
        .orderBy(desc("stat_value"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (zeroifnull(F.sum("count").over(preceding_window)) + 1).alias("leader_rank")
    ranks = (
        entries.groupBy(*leaderboard_keys, "stat_value")
        .count()
        .select(*leaderboard_keys, "stat_value", rank)
    )
    top_ranks = ranks.filter(col("leader_rank") <= size).withColumn(
        "leader_rank", col("leader_rank").cast("int")
    )
    return lookup(
        entries,
        materialize_for_broadcast(top_ranks),
        [*leaderboard_keys, "stat_value"],
        "inner",
    )


def aggregate_careers(player_games: DataFrame, dim_player: DataFrame) -> DataFrame:
    """Aggregate all seasons by player and season type, computing rates from the career totals."""
    keys = ["player_id", "season_type"]
    totals = players.with_rates(players.roll_up(player_games, keys, CAREER_SPAN_AGGS))
    enriched = lookup(
        totals, dim_player.select("player_id", "player_name"), ["player_id"]
    )
    return enriched.select(*keys, "player_name", *totals.columns[len(keys) :])


def compute_stints(player_games: DataFrame) -> DataFrame:
    """Return one row per stint (a player's consecutive games with one franchise), numbered from 1."""
    sort_columns = [
        "season",
        "week",
        "game_id",
        "team_id",
        "season_type",
        "opponent_team_id",
    ]
    metric_exprs = {name: players.TOTALS[name] for name in STINT_METRICS}
    games = player_games.filter("team_id IS NOT NULL").select(
        "player_id", *sort_columns, *to_aliased_columns(metric_exprs)
    )

    ordered_games = order_within_groups(games, ["player_id"], sort_columns)
    ordered_games = ordered_games.running(
        MAX, {"previous": struct(*sort_columns)}, include_current=False
    )
    team_changed = expr("int(previous.team_id IS DISTINCT FROM team_id)")
    games_with_stint = ordered_games.running(SUM, {"stint": team_changed}).rows
    stints = games_with_stint.groupBy(
        "player_id", col("stint").cast("int").alias("stint"), "team_id"
    )
    return stints.agg(*to_aliased_columns(STINT_SPAN_AGGS | sum_exprs(STINT_METRICS)))


def compute_weekly_qualifiers(
    player_games: DataFrame, team_games: DataFrame, dim_player: DataFrame
) -> DataFrame:
    """Compare cumulative volume with ``cutoff * team_games`` for every week from a player's first appearance.

    Both inputs are aggregated by week first, so each window partition has at most one row per week of a season.
    """
    schedule = materialize(
        team_games.filter(REGULAR_SEASON).select("season", "week", "team_id", "game_id")
    )
    calendar = materialize_for_broadcast(
        schedule.groupBy("season").agg(collect_set("week").alias("weeks"))
    )
    distinct_games = schedule.groupBy("season", "team_id", "game_id").agg(
        F.min("week").alias("week")
    )
    weekly_games = distinct_games.groupBy("season", "team_id", "week").agg(
        count("*").alias("team_games")
    )

    pool_games = lookup(
        player_games.filter(REGULAR_SEASON),
        _get_pool_members(dim_player),
        ["player_id"],
        "inner",
    )
    volume_cases = " ".join(
        f"WHEN '{name}' THEN {pool.volume}" for name, pool in POOLS.items()
    )
    aggs = {
        "team_id": "max(struct(game_id, team_id)).team_id",
        "volume": f"sum(CASE pool {volume_cases} END)",
    }
    weekly_volume = pool_games.groupBy("season", "player_id", "cutoff", "week").agg(
        *to_aliased_columns(aggs)
    )

    running_totals = lookup(
        _compute_weekly_running_total(weekly_volume, "player_id", "volume", calendar),
        _compute_weekly_running_total(weekly_games, "team_id", "team_games", calendar),
        ["season", "week", "team_id"],
    ).fillna(0, ["team_games"])
    qualifies_expr = "team_games > 0 AND volume >= cutoff * team_games AS qualifies"
    return running_totals.selectExpr(
        "season",
        "week",
        "player_id",
        "team_id",
        "cutoff",
        "volume",
        "team_games",
        qualifies_expr,
    )


def _get_pool_members(dim_player: DataFrame) -> DataFrame:
    """Return players who belong to a report pool, with the pool's name and cutoff."""
    pool_cases = " ".join(
        f"WHEN {pool.membership} THEN '{name}'" for name, pool in POOLS.items()
    )
    cutoff_cases = " ".join(
        f"WHEN '{name}' THEN {pool.cutoff}" for name, pool in POOLS.items()
    )
    members = dim_player.selectExpr(
        "player_id", f"CASE {pool_cases} END AS pool"
    ).filter("pool IS NOT NULL")
    return with_column_exprs(members, {"cutoff": f"CASE pool {cutoff_cases} END"})


def _compute_weekly_running_total(
    weekly_totals: DataFrame, key: str, value_column: str, calendar: DataFrame
) -> DataFrame:
    """Compute a running total of ``value_column``, forward-filled across the season's weeks with no activity."""
    week_window = Window.partitionBy("season", key).orderBy("week")
    running_totals = weekly_totals.withColumns(
        {
            value_column: F.sum(value_column).over(week_window),
            "next_week": lead("week").over(week_window),
        }
    )
    filled_weeks = expr(
        "explode(filter(weeks, later -> later >= week AND (next_week IS NULL OR later < next_week)))"
    )
    return (
        lookup(running_totals, calendar, ["season"], "inner")
        .withColumn("week", filled_weeks)
        .drop("weeks", "next_week")
    )


def find_teammate_networks(player_games: DataFrame) -> DataFrame:
    """Assign each player to a connected component of the teammate graph, identified by its lowest player id.

    Each player is linked to the lowest id in their lineup, which needs one edge per player rather than per pair.
    """
    lineup_keys = ["game_id", "team_id"]
    members = materialize(
        player_games.filter("team_id IS NOT NULL").select(*lineup_keys, "player_id")
    )
    edges = with_group_totals(
        members, lineup_keys, {"anchor": "min(player_id)"}
    ).select("player_id", "anchor")
    components = materialize(
        connected_components(edges).toDF("player_id", "network_id")
    )
    return with_group_totals(components, ["network_id"], {"network_size": "count(*)"})


def season_leaders(
    spark: SparkSession, location: str, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return yardage and touchdown leaderboards for each regular season."""
    player_seasons, dim_player, dim_team = open_model(spark, location).tables(
        "player_seasons", "dim_player", "dim_team"
    )
    enriched = players.with_labels(
        rank_season_leaders(player_seasons, size), dim_player, dim_team
    )
    return enriched.select(
        "season",
        "category",
        "player_id",
        "player_name",
        "team_abbr",
        "stat_value",
        "leader_rank",
    )


def player_careers(spark: SparkSession, location: str) -> DataFrame:
    """Return career totals and rates for every player."""
    return aggregate_careers(
        *open_model(spark, location).tables("player_games", "dim_player")
    )


def player_stints(spark: SparkSession, location: str) -> DataFrame:
    """Return each player's franchise stints, with totals per stint."""
    return compute_stints(open_model(spark, location).player_roles)


def weekly_qualifiers(spark: SparkSession, location: str) -> DataFrame:
    """Return whether each player met the reports' cumulative volume threshold after each regular-season week."""
    return compute_weekly_qualifiers(
        *open_model(spark, location).tables("player_roles", "team_sides", "dim_player")
    )


def teammate_networks(spark: SparkSession, location: str) -> DataFrame:
    """Group players transitively connected by shared lineups, across trades, seasons and leagues."""
    return find_teammate_networks(open_model(spark, location).player_roles)
