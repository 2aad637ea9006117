"""Credit yards gained after a lateral to its recipient, matching published statistics.

Play-by-play attributes the entire gain to the initial receiver or rusher. The supplementary ``laterals`` feed
provides the lateral recipient and their yardage.
"""

from pyspark.sql import DataFrame, SparkSession

from hashmark.functions.expressions import to_aliased_columns
from hashmark.operators.curation import TableSpec, clean_rows
from hashmark.operators.lookups import lookup
from hashmark.plans.model import open_model
from hashmark.plans.players import (
    PLAYER_SEASON_KEYS,
    RECEIVING,
    ROLES,
    RUSHING,
    PlayerRole,
)
from hashmark.runtime import run_concurrently
from hashmark.sources.feeds import open_archive

LATERALS = TableSpec(keys=["game_id", "play_id"], scope=["season"])
BALL_CARRIER_ROLES = (RECEIVING, RUSHING)


def compute_lateral_adjusted_yards(
    fact_play: DataFrame, laterals: DataFrame
) -> DataFrame:
    """Compute lateral-adjusted receiving and rushing yards, and the net adjustments, by player and season.

    ``laterals`` must have at most one row per play. Yards are reassigned only if the play meets the role's
    condition and both the lateral yards and recipient are non-null. Plays are scanned and aggregated once.
    """
    lateral_columns = [
        name for role in BALL_CARRIER_ROLES for name in _lateral_columns(role)
    ]
    plays = lookup(
        fact_play.drop(*lateral_columns),
        laterals.select(*LATERALS.keys, *lateral_columns),
        LATERALS.keys,
    )

    stack_rows = []
    for role in ROLES:
        role_and_player = f"'{role.name}', if({role.condition}, {role.player}, NULL)"
        if role in BALL_CARRIER_ROLES:
            recipient_column, yards_column = _lateral_columns(role)
            lateral_yards = (
                f"bigint(if({recipient_column} IS NULL, NULL, {yards_column}))"
            )
            stack_rows.append(
                f"{role_and_player}, bigint({role.name}_yards), -{lateral_yards}"
            )
            stack_rows.append(
                f"'{role.name}', if({role.condition} AND {yards_column} IS NOT NULL, {recipient_column}, NULL), 0L, {lateral_yards}"
            )
        else:
            stack_rows.append(f"{role_and_player}, 0L, 0L")
    player_yards = plays.selectExpr(
        "*",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (role, player_id, gained, moved)",
    )

    def sum_for_role(column: str, role: PlayerRole) -> str:
        return f"coalesce(sum({column}) FILTER (WHERE role = '{role.name}'), 0)"

    aggs = {
        f"net_lateral_{role.name}": sum_for_role("moved", role)
        for role in BALL_CARRIER_ROLES
    }
    aggs |= {
        f"{role.name}_yards": f"{sum_for_role('gained', role)} + {sum_for_role('moved', role)}"
        for role in BALL_CARRIER_ROLES
    }
    season_totals = (
        player_yards.filter("player_id IS NOT NULL")
        .groupBy(*PLAYER_SEASON_KEYS)
        .agg(*to_aliased_columns(aggs))
    )
    return season_totals.selectExpr(
        "*", "receiving_yards + rushing_yards AS scrimmage_yards"
    )


def read_latest_laterals(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest ``laterals.parquet`` snapshots at ``location``, keeping the row that sorts first per play."""
    return clean_rows(open_archive(spark, location)("laterals"), LATERALS)


def lateral_credit(spark: SparkSession, location: str) -> DataFrame:
    """Return season yards per player, crediting yards after a lateral to its recipient."""
    model = open_model(spark, location)
    fact_play, laterals, dim_player = run_concurrently(
        spark,
        lambda: model.fact_play,
        lambda: read_latest_laterals(spark, location),
        lambda: model.dim_player,
    )
    adjusted_yards = compute_lateral_adjusted_yards(fact_play, laterals)
    enriched = lookup(
        adjusted_yards, dim_player.select("player_id", "player_name"), ["player_id"]
    )
    return enriched.select(
        *PLAYER_SEASON_KEYS,
        "player_name",
        *adjusted_yards.columns[len(PLAYER_SEASON_KEYS) :],
    )


def _lateral_columns(role: PlayerRole) -> tuple[str, str]:
    return f"lateral_{role.player}", f"lateral_{role.name}_yards"
