"""Play aggregates by drive, situation and passer-receiver pair."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from hashmark.functions.expressions import to_aliased_columns, sum_exprs
from hashmark.operators.lookups import lookup, translate
from hashmark.operators.sequences import order_within_groups
from hashmark.plans.model import open_model
from hashmark.plans.players import RECEIVING
from hashmark.plans.star import filter_scrimmage_plays

# In priority order: a drive gets the first outcome whose condition matches any of its plays.
DRIVE_OUTCOMES = {
    "turnover": "interception = 1 OR fumble_lost = 1",
    "touchdown": "pass_touchdown = 1 OR rush_touchdown = 1",
    "safety": "safety = 1",
    "field_goal_attempt": "field_goal_attempt = 1",
    "punt": "punt_attempt = 1",
    "downs": "fourth_down_failed = 1",
}
DRIVE_AGGS = {
    "team_id": "min_by(posteam_team_id, play_id)",
    "start_yardline": "min_by(yardline_100, play_id)",
    "plays": "count(*)",
    "yards": "sum(yards_gained)",
    "epa": "sum(epa)",
}

SITUATION_DIMENSIONS = {
    "down_label": "string(down)",
    "distance": "CASE WHEN ydstogo <= 3 THEN 'short' WHEN ydstogo <= 7 THEN 'medium' ELSE 'long' END",
    "field_zone": """
        CASE WHEN yardline_100 <= 20 THEN 'red_zone' WHEN yardline_100 < 50 THEN 'opponent_half' ELSE 'own_half' END""",
}
SITUATION_RATES = {
    "pass_rate": "pass",
    "epa_per_play": "epa",
    "success_rate": "success",
    "explosive_rate": "is_explosive",
}

PASSER_RECEIVER_AGGS = {
    "targets": "count(*)",
    "receptions": "coalesce(sum(complete_pass), 0)",
    "receiving_yards": "coalesce(sum(receiving_yards), 0)",
    "touchdowns": "coalesce(sum(pass_touchdown), 0)",
    "epa_per_target": "coalesce(sum(epa), 0) / count(*)",
}


def summarize_drives(fact_play: DataFrame) -> DataFrame:
    """Return one row per drive with a scrimmage play. Kicks affect the outcome but not the play, yard or EPA totals."""
    scrimmage_aggs = {
        name: f"{agg_expr} FILTER (WHERE is_scrimmage_play = 1)"
        for name, agg_expr in DRIVE_AGGS.items()
    }
    outcome_cases = " ".join(
        f"WHEN bool_or({condition}) THEN '{outcome}'"
        for outcome, condition in DRIVE_OUTCOMES.items()
    )
    result_aggs = {
        "possession_sec": "max(drive_time_of_possession_sec)",
        "outcome": f"CASE {outcome_cases} ELSE 'other' END",
    }
    drives = fact_play.filter("fixed_drive IS NOT NULL").groupBy(
        "game_id", "fixed_drive"
    )
    return drives.agg(*to_aliased_columns(scrimmage_aggs | result_aggs)).filter(
        "plays > 0"
    )


def aggregate_by_situation(fact_play: DataFrame) -> DataFrame:
    """Compute each offense's rates by season and situation, with subtotals labelled ``all``.

    Plays are pre-aggregated by situation, so the eight grouping sets expand aggregated rows rather than plays.
    """
    is_valid_situation = "posteam_team_id IS NOT NULL AND down BETWEEN 1 AND 4 AND ydstogo >= 1 AND yardline_100 BETWEEN 1 AND 99"
    sum_aggs = sum_exprs(SITUATION_RATES.values())
    grouped = (
        filter_scrimmage_plays(fact_play)
        .filter(is_valid_situation)
        .groupBy(
            "season",
            *to_aliased_columns({"team_id": "posteam_team_id", **SITUATION_DIMENSIONS}),
        )
    )
    situation_totals = grouped.agg(
        *to_aliased_columns({"plays": "count(*)", **sum_aggs})
    )

    team_keys = ["season", "team_id"]
    grouping_sets = [
        [*team_keys, *dimensions]
        for size in range(len(SITUATION_DIMENSIONS) + 1)
        for dimensions in combinations(SITUATION_DIMENSIONS, size)
    ]
    subtotals = situation_totals.groupingSets(
        grouping_sets, *team_keys, *SITUATION_DIMENSIONS
    ).agg(*to_aliased_columns(sum_exprs(["plays"]) | sum_aggs))
    label_exprs = [
        f"coalesce({name}, 'all') AS {name}" for name in SITUATION_DIMENSIONS
    ]
    rate_exprs = [
        f"{numerator} / plays AS {rate}" for rate, numerator in SITUATION_RATES.items()
    ]
    return subtotals.selectExpr(*team_keys, *label_exprs, "plays", *rate_exprs)


def aggregate_passer_receiver_pairs(
    fact_play: DataFrame, dim_player: DataFrame
) -> DataFrame:
    """Aggregate by season, passer and receiver, adding the receiver's target share and rank for that passer."""
    passer_keys = ["season", "passer_player_id"]
    receiver_key = "receiver_player_id"
    targets = fact_play.filter(
        f"{RECEIVING.condition} AND passer_player_id IS NOT NULL"
    )
    pairs = order_within_groups(
        targets.groupBy(*passer_keys, receiver_key).agg(
            *to_aliased_columns(PASSER_RECEIVER_AGGS)
        ),
        passer_keys,
        [desc("targets"), receiver_key],
    )

    passer_totals = pairs.rows.groupBy(passer_keys).agg(
        F.sum("targets").alias("passer_targets")
    )
    ranked_pairs = lookup(
        pairs.numbered("target_rank").rows, passer_totals, passer_keys
    )
    name_columns = {"passer_player_id": "passer_name", receiver_key: "receiver_name"}
    enriched = translate(
        ranked_pairs, dim_player, "player_id", "player_name", name_columns
    )
    share_expr = "targets / passer_targets AS passer_share"
    return enriched.selectExpr(
        *passer_keys,
        receiver_key,
        *name_columns.values(),
        *PASSER_RECEIVER_AGGS,
        share_expr,
        "target_rank",
    )


def drive_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return each drive's starting field position, totals, time of possession and outcome."""
    return summarize_drives(open_model(spark, location).fact_play)


def situational_splits(spark: SparkSession, location: str) -> DataFrame:
    """Return offensive tendency and efficiency by down, distance and field zone, including all subtotals."""
    return aggregate_by_situation(open_model(spark, location).fact_play)


def passer_receiver_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Return volume and efficiency for each passer-receiver pair."""
    return aggregate_passer_receiver_pairs(
        *open_model(spark, location).tables("fact_play", "dim_player")
    )
