"""Player statistics by game and season.

Only additive measures are rolled up to coarser grains. Rates are recomputed from the sums at each
grain, so a three-attempt game is not weighted the same as a forty-attempt game.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hashmark.functions.expressions import (
    with_column_exprs,
    to_aliased_columns,
    ratio_exprs,
    sum_exprs,
)
from hashmark.operators.lookups import lookup
from hashmark.plans.star import GAME_KEYS, NOT_TWO_POINT

PLAYER_GAME_KEYS = (*GAME_KEYS, "player_id", "team_id", "opponent_team_id")
PLAYER_SEASON_KEYS = ("season", "season_type", "player_id")
PLAYER_LABELS = ("player_name", "position", "position_group", "headshot_url")
OFFENSE_AND_DEFENSE = (
    "posteam_team_id AS team_id",
    "defteam_team_id AS opponent_team_id",
)


@dataclass(frozen=True)
class PlayerRole:
    """A player's role in a play, defined by a player id column, a play filter and per-play measure expressions."""

    name: str
    player: str
    play_condition: str
    amounts: Mapping[str, str]

    @property
    def condition(self) -> str:
        return (
            f"{self.play_condition} AND {NOT_TWO_POINT} AND {self.player} IS NOT NULL"
        )


# Sacks are attributed to the passer, while scrambles count as carries.
PASSING = PlayerRole(
    "passing",
    "passer_player_id",
    "play_type IN ('pass', 'qb_spike')",
    {
        "pass_plays": "1",
        "attempts": "int(complete_pass) + incomplete_pass + interception",
        "completions": "complete_pass",
        "passing_yards": "passing_yards",
        "passing_tds": "pass_touchdown",
        "interceptions": "interception",
        "sacks": "sack",
        "sack_yards_lost": "if(sack = 1, yards_gained, 0)",
        "passing_air_yards": "if(sack = 0, air_yards, NULL)",
        "passing_first_downs": "first_down_pass",
        "passing_epa": "qb_epa",
        "passing_successes": "success",
        "cpoe_total": "cpoe",
        "cpoe_plays": "if(cpoe IS NOT NULL, 1, 0)",
    },
)
RUSHING = PlayerRole(
    "rushing",
    "rusher_player_id",
    "play_type IN ('run', 'qb_kneel')",
    {
        "carries": "1",
        "rushing_yards": "rushing_yards",
        "rushing_tds": "rush_touchdown",
        "rushing_first_downs": "first_down_rush",
        "rushing_epa": "epa",
        "rushing_successes": "success",
        "rushes_10_plus": "if(rushing_yards >= 10, 1, 0)",
    },
)
RECEIVING = PlayerRole(
    "receiving",
    "receiver_player_id",
    "play_type = 'pass' AND sack = 0",
    {
        "targets": "1",
        "receptions": "complete_pass",
        "receiving_yards": "receiving_yards",
        "receiving_tds": "pass_touchdown",
        "receiving_air_yards": "air_yards",
        "receiving_yards_after_catch": "yards_after_catch",
        "receiving_first_downs": "first_down_pass",
        "receiving_epa": "epa",
        "receiving_successes": "success",
        "receptions_20_plus": "if(receiving_yards >= 20, 1, 0)",
    },
)
ROLES = (PASSING, RUSHING, RECEIVING)
ROLE_MEASURES = [measure for role in ROLES for measure in role.amounts]
ROLE_SUMS = {
    measure: f"sum(if(role = {index}, {expr}, NULL))"
    for index, role in enumerate(ROLES)
    for measure, expr in role.amounts.items()
}
TEAM_VOLUME = {"team_targets": "count(*)", "team_air_yards": "sum(air_yards)"}
ADDITIVE_MEASURES = (*ROLE_MEASURES, *TEAM_VOLUME)

RATES = ratio_exprs(
    {
        "completion_pct": ("completions", "attempts"),
        "yards_per_attempt": ("passing_yards", "attempts"),
        "passing_epa_per_play": ("passing_epa", "pass_plays"),
        "passing_success_rate": ("passing_successes", "pass_plays"),
        "cpoe": ("cpoe_total", "cpoe_plays"),
        "yards_per_carry": ("rushing_yards", "carries"),
        "rushing_epa_per_carry": ("rushing_epa", "carries"),
        "rushing_success_rate": ("rushing_successes", "carries"),
        "catch_rate": ("receptions", "targets"),
        "yards_per_target": ("receiving_yards", "targets"),
        "yards_per_reception": ("receiving_yards", "receptions"),
        "receiving_epa_per_target": ("receiving_epa", "targets"),
        "average_depth_of_target": ("receiving_air_yards", "targets"),
        "target_share": ("targets", "team_targets"),
        "air_yards_share": ("receiving_air_yards", "team_air_yards"),
    }
)
# Passes are credited to both passer and receiver, so summing total_tds or total_epa across players double-counts.
TOTALS = {
    "scrimmage_yards": "rushing_yards + receiving_yards",
    "total_tds": "passing_tds + rushing_tds + receiving_tds",
    "total_epa": "passing_epa + rushing_epa + receiving_epa",
}


def aggregate_role_by_game(fact_play: DataFrame, role: PlayerRole) -> DataFrame:
    """Aggregate one role's measures per player and game. A measure is null if all its inputs are null."""
    role_plays = fact_play.filter(role.condition).selectExpr(
        "*", f"{role.player} AS player_id", *OFFENSE_AND_DEFENSE
    )
    measures = {measure: f"sum({expr})" for measure, expr in role.amounts.items()}
    return role_plays.groupBy(*PLAYER_GAME_KEYS).agg(*to_aliased_columns(measures))


def _explode_player_roles(fact_play: DataFrame) -> DataFrame:
    """Explode each play into one row per credited ``player_id`` and ``role``, an index into ``ROLES``."""
    player_ids = ", ".join(
        f"if({role.condition}, {role.player}, NULL)" for role in ROLES
    )
    exploded_df = fact_play.selectExpr(
        "*",
        *OFFENSE_AND_DEFENSE,
        f"posexplode(array({player_ids})) AS (role, player_id)",
    )
    return exploded_df.filter("player_id IS NOT NULL")


def aggregate_roles(
    fact_play: DataFrame, group_keys: Sequence[str] = PLAYER_GAME_KEYS
) -> DataFrame:
    """Aggregate all role measures in a single pass by ``group_keys`` (player and game by default).

    A role's measures are 0 for players with no plays in that role.
    """
    measures = {
        measure: f"coalesce({sum_expr}, 0)" for measure, sum_expr in ROLE_SUMS.items()
    }
    return (
        _explode_player_roles(fact_play)
        .groupBy(*group_keys)
        .agg(*to_aliased_columns(measures))
    )


def aggregate_team_volume(fact_play: DataFrame) -> DataFrame:
    """Aggregate each offense's targets and air yards per game."""
    targets = fact_play.filter(RECEIVING.condition).withColumnRenamed(
        "posteam_team_id", "team_id"
    )
    return targets.groupBy("game_id", "team_id").agg(*to_aliased_columns(TEAM_VOLUME))


def aggregate_player_games(fact_play: DataFrame) -> DataFrame:
    """Return the ``aggregate_roles`` measures plus team share denominators, including for players with no targets.

    The denominators match ``aggregate_team_volume``, but use a window over the player rows so that plays are
    aggregated only once. They are computed before nulls are coalesced to 0, and are null if ``team_id`` is null.
    """
    totals = (
        _explode_player_roles(fact_play)
        .groupBy(*PLAYER_GAME_KEYS)
        .agg(*to_aliased_columns(ROLE_SUMS))
    )
    team_volume = {
        name: f"if(team_id IS NULL, NULL, sum({measure}) OVER (PARTITION BY game_id, team_id))"
        for name, measure in zip(
            TEAM_VOLUME, ("targets", "receiving_air_yards"), strict=True
        )
    }
    return with_column_exprs(
        totals,
        {
            **{measure: f"coalesce({measure}, 0)" for measure in ROLE_MEASURES},
            **team_volume,
        },
    )


def roll_up(
    player_games: DataFrame, group_keys: Sequence[str], extra_aggs: Mapping[str, str]
) -> DataFrame:
    """Sum the additive measures to a coarser grain. The ``extra_aggs`` columns precede the sums in the output."""
    return player_games.groupBy(*group_keys).agg(
        *to_aliased_columns({**extra_aggs, **sum_exprs(ADDITIVE_MEASURES)})
    )


def aggregate_player_seasons(player_games: DataFrame) -> DataFrame:
    """Aggregate to one row per player, season and season type. Traded players are listed under their latest team."""
    extra_aggs = {
        "games": "count(DISTINCT game_id)",
        "team_id": "max(struct(week, game_id, team_id)).team_id",
    }
    return roll_up(player_games, PLAYER_SEASON_KEYS, extra_aggs)


def with_rates(totals: DataFrame) -> DataFrame:
    """Add rates and combined totals to aggregated measures at any grain."""
    return with_column_exprs(totals, {**RATES, **TOTALS})


def with_labels(
    rows: DataFrame, dim_player: DataFrame, dim_team: DataFrame
) -> DataFrame:
    """Denormalize player and team display attributes onto ``rows`` so that dashboards need no joins."""
    labelled_df = lookup(
        rows, dim_player.select("player_id", *PLAYER_LABELS), ["player_id"]
    )
    return lookup(labelled_df, dim_team.select("team_id", "team_abbr"), ["team_id"])


@dataclass(frozen=True)
class PositionView:
    """A view of player seasons restricted to the given position groups and their relevant statistics."""

    groups: Sequence[str]
    statistics: Sequence[str]

    @property
    def membership(self) -> str:
        return f"position_group IN ({', '.join(map(repr, self.groups))})"

    def of(self, player_seasons: DataFrame) -> DataFrame:
        """Filter ``agg_player_season`` to this view's position groups and select its columns."""
        return player_seasons.filter(self.membership).select(
            *VIEW_ID_COLUMNS, *self.statistics
        )


# Output columns of the position views.
VIEW_ID_COLUMNS = "season season_type player_id player_name position team_id team_abbr headshot_url games".split()
QB_STATISTICS = """
    pass_plays attempts completions completion_pct passing_yards yards_per_attempt passing_tds interceptions
    sacks sack_yards_lost passing_air_yards passing_first_downs passing_epa passing_epa_per_play
    passing_success_rate cpoe carries rushing_yards rushing_tds rushing_epa total_tds total_epa
""".split()
RB_STATISTICS = """
    carries rushing_yards yards_per_carry rushing_tds rushing_first_downs rushing_epa rushing_epa_per_carry
    rushing_success_rate rushes_10_plus targets receptions receiving_yards receiving_tds receiving_epa
    target_share scrimmage_yards total_tds total_epa
""".split()
WR_TE_STATISTICS = """
    targets receptions catch_rate receiving_yards yards_per_reception yards_per_target receiving_tds
    receiving_air_yards average_depth_of_target receiving_yards_after_catch receiving_first_downs receiving_epa
    receiving_epa_per_target target_share air_yards_share receptions_20_plus carries rushing_yards
    scrimmage_yards total_tds total_epa
""".split()

VIEWS = {
    "agg_qb_season": PositionView(["QB"], QB_STATISTICS),
    "agg_rb_season": PositionView(["RB"], RB_STATISTICS),
    "agg_wr_te_season": PositionView(["WR", "TE"], WR_TE_STATISTICS),
}
