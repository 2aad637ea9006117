"""Check the model's referential integrity and reconcile it against independent source figures."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hashmark.functions.expressions import (
    with_column_exprs,
    to_aliased_columns,
    sum_exprs,
)
from hashmark.operators.columns import require_columns
from hashmark.operators.curation import TableSpec, clean_rows
from hashmark.operators.lookups import lookup, materialize_for_broadcast
from hashmark.plans.model import Model, open_model
from hashmark.plans.players import (
    PASSING,
    PLAYER_SEASON_KEYS,
    RECEIVING,
    ROLE_MEASURES,
    ROLES,
    RUSHING,
)
from hashmark.plans.silver import CALENDAR_RULES
from hashmark.runtime import run_concurrently
from hashmark.sources.feeds import open_archive

# Foreign key columns, mapped to the entity they reference.
PLAY_FOREIGN_KEYS = {
    "game_id": "game",
    **{role.player: "player" for role in ROLES},
    "posteam": "team",
    "defteam": "team",
}
GAME_FOREIGN_KEYS = {"home_team_abbr": "team", "away_team_abbr": "team"}

SCORE_STATUS = """
    CASE WHEN is_completed IS NULL THEN 'unscheduled'
         WHEN NOT is_completed THEN 'not_final'
         WHEN play_home_score IS NULL THEN 'no_plays'
         WHEN play_home_score = home_score AND play_away_score = away_score THEN 'match'
         ELSE 'mismatch' END"""

# The tracking feed's stat types, mapped to the measure that counts the same plays.
TRACKING_VOLUME_COLUMNS = {
    PASSING.name: "pass_plays",
    RUSHING.name: "carries",
    RECEIVING.name: "targets",
}
TRACKING_STATUS = """
    CASE WHEN tracked_plays IS NULL THEN 'only_plays'
         WHEN play_count IS NULL THEN 'only_tracking'
         WHEN play_count = tracked_plays THEN 'match'
         ELSE 'mismatch' END"""

BOX_SCORES = TableSpec(
    keys=["season", "season_type", "week", "player_id"],
    scope=["season"],
    rules=CALENDAR_RULES,
)
# The source values a few plays differently in its published totals, so EPA may differ by up to this amount.
EPA_TOLERANCE = 2.0
PUBLISHED_STATUS = """
    CASE WHEN published_value IS NULL THEN 'only_plays'
         WHEN play_value IS NULL THEN 'only_published'
         WHEN play_value = published_value OR abs(play_value - published_value) <= tolerance THEN 'match'
         ELSE 'mismatch' END"""


def find_orphans(model: Model) -> DataFrame:
    """Return foreign key values with no matching dimension row, with their row counts and season ranges."""

    def summarize_foreign_keys(
        df: DataFrame, foreign_keys: Mapping[str, str]
    ) -> DataFrame:
        values = df.unpivot(
            "season", list(foreign_keys), "check_name", "orphan_value"
        ).filter("orphan_value IS NOT NULL")
        agg_exprs = to_aliased_columns(
            {
                "row_count": "count(*)",
                "first_season": "min(season)",
                "last_season": "max(season)",
            }
        )
        key_stats = values.groupBy("check_name", "orphan_value").agg(*agg_exprs)
        return key_stats.withColumn("kind", col("check_name")).replace(
            dict(foreign_keys), subset="kind"
        )

    fact, games, players, teams = model.tables(
        "fact_play", "dim_game", "dim_player", "teams"
    )
    dimension_keys = [
        games.selectExpr("'game' AS kind", "game_id AS orphan_value"),
        players.selectExpr("'player'", "player_id"),
        teams.selectExpr("'team'", "team_abbr"),
    ]
    referenced_keys = summarize_foreign_keys(fact, PLAY_FOREIGN_KEYS).union(
        summarize_foreign_keys(games, GAME_FOREIGN_KEYS)
    )
    return lookup(
        referenced_keys,
        reduce(DataFrame.union, dimension_keys),
        ["kind", "orphan_value"],
        "left_anti",
    ).drop("kind")


def reconcile_scores(fact: DataFrame, dim_game: DataFrame) -> DataFrame:
    """Compare each game's final score in the schedule with the last non-null running score in its plays."""
    score_filter = (
        "FILTER (WHERE total_home_score IS NOT NULL AND total_away_score IS NOT NULL)"
    )
    last_score = {
        f"play_{side}_score": f"max_by(total_{side}_score, play_id) {score_filter}"
        for side in ("home", "away")
    }
    play_scores = fact.groupBy("game_id").agg(
        *to_aliased_columns({**last_score, "plays": "count(*)"})
    )
    games = dim_game.select("game_id", "home_score", "away_score", "is_completed").join(
        play_scores, "game_id", "full"
    )
    return with_column_exprs(
        games, {"plays": "coalesce(plays, 0)", "status": SCORE_STATUS}
    ).drop("is_completed")


def reconcile_tracking(player_games: DataFrame, tracking: DataFrame) -> DataFrame:
    """Compare each player's weekly play counts with the tracking feed, for the seasons that feed covers."""
    keys = ["stat_type", "season", "week", "player_id"]
    tracking_counts = tracking.filter("tracked_plays IS NOT NULL").withColumnRenamed(
        "player_gsis_id", "player_id"
    )
    volume_columns = [
        col(measure).alias(stat_type)
        for stat_type, measure in TRACKING_VOLUME_COLUMNS.items()
    ]
    play_counts = player_games.unpivot(
        keys[1:], volume_columns, "stat_type", "play_count"
    ).filter("play_count > 0")
    coverage = materialize_for_broadcast(
        tracking_counts.select("stat_type", "season").distinct()
    )
    covered_counts = lookup(play_counts, coverage, coverage.columns, "left_semi")

    combined_df = covered_counts.unionByName(
        tracking_counts.select(*keys, "tracked_plays"), allowMissingColumns=True
    )
    counts = combined_df.groupBy(keys).agg(
        *to_aliased_columns(sum_exprs(["play_count", "tracked_plays"]))
    )
    return with_column_exprs(
        counts, {"difference": "play_count - tracked_plays", "status": TRACKING_STATUS}
    )


def reconcile_published(
    player_games: DataFrame, published: DataFrame, epa_tolerance: float = EPA_TOLERANCE
) -> DataFrame:
    """Compare season totals with a source's published player statistics, one row per player and statistic.

    ``published`` holds weekly or season rows with ``season``, ``season_type``, ``player_id`` and any
    of the role measure columns. Counts must match exactly, and EPA within ``epa_tolerance``.
    Statistics that are zero or missing on both sides are omitted.
    """
    require_columns(published, PLAYER_SEASON_KEYS)
    statistics = [measure for measure in ROLE_MEASURES if measure in published.columns]
    if not statistics:
        raise ValueError("the published table has none of the player measures")

    def unpivot_season_totals(df: DataFrame, value_column: str) -> DataFrame:
        agg_exprs = to_aliased_columns(
            {measure: f"double(sum({measure}))" for measure in statistics}
        )
        season_totals = df.groupBy(*PLAYER_SEASON_KEYS).agg(*agg_exprs)
        return season_totals.unpivot(
            PLAYER_SEASON_KEYS, statistics, "statistic", value_column
        )

    combined_df = unpivot_season_totals(player_games, "play_value").unionByName(
        unpivot_season_totals(published, "published_value"), True
    )
    totals = combined_df.groupBy(*PLAYER_SEASON_KEYS, "statistic").agg(
        *to_aliased_columns(sum_exprs(["play_value", "published_value"]))
    )
    tolerance = when(col("statistic").endswith("_epa"), epa_tolerance).otherwise(0.0)
    comparison_df = totals.filter("play_value != 0 OR published_value != 0").withColumn(
        "tolerance", tolerance
    )
    return with_column_exprs(
        comparison_df,
        {"difference": "play_value - published_value", "status": PUBLISHED_STATUS},
    )


def orphan_keys(spark: SparkSession, location: str) -> DataFrame:
    """Check the star schema's referential integrity: report keys and abbreviations with no dimension row."""
    return find_orphans(open_model(spark, location))


def score_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Check whether each game's final score in the schedule matches the running score of its plays."""
    return reconcile_scores(
        *open_model(spark, location).tables("fact_play", "dim_game")
    )


def tracking_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Check whether each player's weekly play counts match those in the tracking feed."""
    return reconcile_tracking(
        *open_model(spark, location).tables("player_roles", "tracking")
    )


def published_stats_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Each player's season totals beside the source's own box scores in ``player_stats.parquet``.

    The box scores are curated like any feed. They give yards after a lateral to the player who caught it, so
    rushing and receiving yards are expected to differ by what ``lateral_credit`` moves.
    """
    player_games, box_scores = run_concurrently(
        spark,
        lambda: open_model(spark, location).player_roles,
        lambda: clean_rows(open_archive(spark, location)("player_stats"), BOX_SCORES),
    )
    return reconcile_published(player_games, box_scores)
