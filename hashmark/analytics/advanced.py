"""Season aggregates of the two weekly player feeds: tracking metrics and manually charted counts."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hashmark.functions.expressions import to_aliased_columns, ratio_exprs, sum_exprs
from hashmark.functions.numeric import weighted_mean
from hashmark.operators.lookups import lookup
from hashmark.plans.model import open_model
from hashmark.sources.feeds import CHARTING, TRACKING

TRACKING_METRICS = list(chain.from_iterable(TRACKING.stat_types.values()))
CHARTING_METRICS = list(chain.from_iterable(CHARTING.stat_types.values()))
# Rate name -> (numerator from the charting feed, denominator from play-by-play).
CHARTING_RATES = {
    "pressure_rate": ("times_pressured", "pass_plays"),
    "yards_after_contact_per_carry": ("rushing_yards_after_contact", "carries"),
    "drop_rate": ("receiving_drop", "targets"),
}


def aggregate_tracking_stats(tracking: DataFrame) -> DataFrame:
    """Aggregate weekly averages by player and season, weighting each week by its tracked plays."""
    weekly_stats = tracking.filter("tracked_plays > 0").withColumnRenamed(
        "player_gsis_id", "player_id"
    )
    base_aggs = to_aliased_columns(
        {
            "team_id": "max_by(team_id, week)",
            "weeks": "count(*)",
            "tracked_plays": "sum(tracked_plays)",
        }
    )
    weighted_means = [
        weighted_mean(metric, "tracked_plays").alias(metric)
        for metric in TRACKING_METRICS
    ]
    return weekly_stats.groupBy("stat_type", "season", "season_type", "player_id").agg(
        *base_aggs, *weighted_means
    )


def aggregate_charting_stats(
    charting: DataFrame, silver_players: DataFrame, player_games: DataFrame
) -> DataFrame:
    """Sum charted counts by player and season, adding rates where ``pfr_id`` matches exactly one player."""
    keys = ["season", "pfr_player_id"]
    totals = charting.groupBy(keys).agg(
        *to_aliased_columns(
            {"games": "count(DISTINCT game_id)", **sum_exprs(CHARTING_METRICS)}
        )
    )
    id_mapping = silver_players.groupBy("pfr_id").agg(
        expr("if(count(*) = 1, min(gsis_id), NULL) AS player_id")
    )
    denominators = player_games.groupBy("season", "player_id").agg(
        *to_aliased_columns(
            sum_exprs(denominator for _, denominator in CHARTING_RATES.values())
        )
    )
    joined = lookup(
        lookup(totals, id_mapping, {"pfr_player_id": "pfr_id"}),
        denominators,
        ["season", "player_id"],
    )
    return joined.select(
        *keys,
        "player_id",
        "games",
        *CHARTING_METRICS,
        *to_aliased_columns(ratio_exprs(CHARTING_RATES))
    )


def tracking_season(spark: SparkSession, location: str) -> DataFrame:
    """Return tracking metrics by player and season, weighted by play count."""
    return aggregate_tracking_stats(open_model(spark, location).tracking)


def charting_season(spark: SparkSession, location: str) -> DataFrame:
    """Return charted counts by player and season, with rates based on play-by-play volume."""
    return aggregate_charting_stats(
        *open_model(spark, location).tables("charting", "players", "player_roles")
    )
