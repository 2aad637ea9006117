"""Team analytics: rolling EPA and division standings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, zeroifnull

from hashmark.functions.expressions import to_aliased_columns
from hashmark.operators.lookups import lookup
from hashmark.operators.sequences import SUM, order_within_groups
from hashmark.plans.model import open_model
from hashmark.plans.star import REGULAR_SEASON
from hashmark.plans.teams import SIDES, game_results

RECENT_GAMES = 4
TEAM_RECORD_AGGS = {
    "games": "count(*)",
    "wins": "count_if(margin > 0)",
    "losses": "count_if(margin < 0)",
    "ties": "count_if(margin = 0)",
    "point_differential": "sum(margin)",
    "win_pct": "avg(score)",
}


def compute_rolling_epa(
    team_games: DataFrame, recent_games: int = RECENT_GAMES
) -> DataFrame:
    """Compute each team's rolling and season-to-date EPA per play after every regular-season game.

    The number of games per franchise is unbounded, so this avoids a sliding window frame. Each game is numbered
    and exploded into the rolling windows that contain it, which are then aggregated with a group-by.
    """
    if recent_games < 1:
        raise ValueError("recent_games must be at least 1")
    team_keys = ["season", "team_id"]
    metrics = [f"{side}_{metric}" for side in SIDES for metric in ("epa", "plays")]
    games = team_games.filter(f"{REGULAR_SEASON} AND team_id IS NOT NULL")
    games = games.select(*team_keys, "week", "game_id", "wins", *metrics)

    running_sum_inputs = {"game_number": lit(1), "wins_so_far": zeroifnull("wins")}
    running_sum_inputs.update({f"season_{metric}": col(metric) for metric in metrics})
    running_totals = (
        order_within_groups(games, team_keys, ["week", "game_id"])
        .running(SUM, running_sum_inputs)
        .rows
    )
    exploded = running_totals.selectExpr(
        "*", f"explode(sequence(0, {recent_games - 1:d})) AS games_ago"
    )

    def select_current_game(expr: str) -> str:
        return f"max({expr}) FILTER (WHERE games_ago = 0)"

    aggs = {
        "week": select_current_game("week"),
        "game_id": select_current_game("game_id"),
        "game_number": select_current_game("int(game_number)"),
        **{
            f"recent_{side}_epa_per_play": f"sum({side}_epa) / sum({side}_plays)"
            for side in SIDES
        },
        **{
            f"season_{side}_epa_per_play": select_current_game(
                f"season_{side}_epa / season_{side}_plays"
            )
            for side in SIDES
        },
        "wins_so_far": select_current_game("wins_so_far"),
    }
    rolling_stats = exploded.groupBy(
        *team_keys, F.expr("game_number + games_ago AS last_game")
    ).agg(*to_aliased_columns(aggs))
    return rolling_stats.filter("game_number IS NOT NULL").drop("last_game")


def compute_standings(dim_game: DataFrame, dim_team: DataFrame) -> DataFrame:
    """Compute each team's regular-season record, mean opponent winning percentage and division rank."""
    team_keys = ["season", "team_id"]
    results = game_results(dim_game.filter("game_type = 'REG'")).filter(
        "team_id IS NOT NULL"
    )
    team_records = results.groupBy(team_keys).agg(*to_aliased_columns(TEAM_RECORD_AGGS))
    with_opponent_win_pct = lookup(
        results,
        team_records.select(*team_keys, "win_pct"),
        {"season": "season", "opponent_team_id": "team_id"},
    )
    totals = with_opponent_win_pct.groupBy(team_keys).agg(
        *to_aliased_columns(TEAM_RECORD_AGGS), avg("win_pct").alias("opponent_win_pct")
    )
    standings = lookup(
        totals, dim_team.select("team_id", "team_abbr", "team_division"), ["team_id"]
    )

    sort_columns = [desc("win_pct"), desc("point_differential"), "team_id"]
    ranked = (
        order_within_groups(standings, ["season", "team_division"], sort_columns)
        .numbered("division_rank")
        .rows
    )
    return ranked.select(
        *team_keys,
        "team_abbr",
        "team_division",
        *TEAM_RECORD_AGGS,
        "opponent_win_pct",
        "division_rank",
    )


def team_rolling_form(
    spark: SparkSession, location: str, recent_games: int = RECENT_GAMES
) -> DataFrame:
    """Return each team's rolling and season-to-date efficiency after every game."""
    return compute_rolling_epa(open_model(spark, location).team_games, recent_games)


def division_standings(spark: SparkSession, location: str) -> DataFrame:
    """Return each franchise's record, strength of schedule and division rank, based on scores in the schedule."""
    return compute_standings(
        *open_model(spark, location).tables("dim_game", "dim_team")
    )
