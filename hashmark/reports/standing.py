"""The nine predefined reports, each comparing players or teams to the regular-season average on two metrics."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hashmark.functions.expressions import to_aliased_columns
from hashmark.operators.lookups import lookup
from hashmark.operators.quadrants import Axes, Labels, assign_quadrants
from hashmark.plans.model import Model, open_model
from hashmark.plans.players import PLAYER_LABELS, VIEWS
from hashmark.plans.star import NOT_TWO_POINT, REGULAR_SEASON


@dataclass(frozen=True)
class PlayerPool:
    """Qualification criteria: players in a position view whose volume is at least ``cutoff`` per team game.

    Using the team's game count rather than the player's makes the threshold rise as the season progresses.
    """

    view: str
    volume: str
    cutoff: float
    position: str | None = None

    @property
    def membership(self) -> str:
        """The SQL predicate on ``dim_player`` that selects this pool's players."""
        view_filter = VIEWS[self.view].membership
        return (
            f"{view_filter} AND position = '{self.position}'"
            if self.position
            else view_filter
        )


POOLS = {
    "qb": PlayerPool("agg_qb_season", "pass_plays", 6),
    "rb": PlayerPool("agg_rb_season", "carries", 8),
    "wr": PlayerPool("agg_wr_te_season", "targets", 5, position="WR"),
    "te": PlayerPool("agg_wr_te_season", "targets", 3, position="TE"),
}


@dataclass(frozen=True)
class Report:
    """A comparison of one pool's players, or of teams when ``pool`` is None."""

    axes: Axes
    pool: str | None = None

    @property
    def columns(self) -> list[str]:
        """The output columns for each point, before the quadrant columns are appended."""
        if self.pool is None:
            return ["season", "team_id", *TEAM_LABEL_COLUMNS, *TEAM_METRICS]
        pool = POOLS[self.pool]
        id_columns = [
            "season",
            "player_id",
            "player_name",
            *(["position"] if pool.position else []),
        ]
        return [*id_columns, *TEAM_LABEL_COLUMNS, pool.volume, self.axes.x, self.axes.y]


# Quadrant labels, in order: top left, top right, bottom left, bottom right.
ACCURACY_LABELS = Labels(
    "Efficient, but inaccurate",
    "Efficient and accurate",
    "Inefficient and inaccurate",
    "Accurate, but inefficient",
)
AIR_VS_YAC_LABELS = Labels(
    "Leans on yards after catch",
    "Strong throws and strong YAC",
    "Little from either",
    "Leans on the throw",
)
CONSISTENCY_LABELS = Labels(
    "Consistent, but inefficient",
    "Efficient and consistent",
    "Inefficient and inconsistent",
    "Efficient, but inconsistent",
)
USAGE_LABELS = Labels(
    "Efficient in a small role",
    "Big role, efficient",
    "Small role, inefficient",
    "Big role, inefficient",
)
TEAM_EFFICIENCY_LABELS = Labels(
    "Efficient defense only",
    "Efficient on both sides",
    "Inefficient on both sides",
    "Efficient offense only",
)
TEAM_CONSISTENCY_LABELS = Labels(
    "Consistent defense only",
    "Consistent on both sides",
    "Inconsistent on both sides",
    "Consistent offense only",
)

REPORTS = {
    "qb_epa_cpoe": Report(Axes("cpoe", "passing_epa_per_play", ACCURACY_LABELS), "qb"),
    "qb_air_vs_yac": Report(
        Axes("air_epa_per_completion", "yac_epa_per_completion", AIR_VS_YAC_LABELS),
        "qb",
    ),
    "rb_efficiency": Report(
        Axes("rushing_epa_per_carry", "rushing_success_rate", CONSISTENCY_LABELS), "rb"
    ),
    "wr_role_efficiency": Report(
        Axes("target_share", "receiving_epa_per_target", USAGE_LABELS), "wr"
    ),
    "te_role_efficiency": Report(
        Axes("target_share", "receiving_epa_per_target", USAGE_LABELS), "te"
    ),
    "team_epa": Report(
        Axes(
            "off_epa_per_play",
            "def_epa_per_play",
            TEAM_EFFICIENCY_LABELS,
            invert_y=True,
        )
    ),
    "team_success_rate": Report(
        Axes(
            "off_success_rate",
            "def_success_rate",
            TEAM_CONSISTENCY_LABELS,
            invert_y=True,
        )
    ),
    "offense_epa_vs_success": Report(
        Axes("off_epa_per_play", "off_success_rate", CONSISTENCY_LABELS)
    ),
    "defense_epa_vs_success": Report(
        Axes(
            "def_epa_per_play",
            "def_success_rate",
            CONSISTENCY_LABELS,
            invert_x=True,
            invert_y=True,
        )
    ),
}
TEAM_LABEL_COLUMNS = ("team_abbr", "team_logo_espn")
TEAM_METRICS = (
    "games",
    "off_epa_per_play",
    "def_epa_per_play",
    "off_success_rate",
    "def_success_rate",
)
# Unlike avg(), these include completions with a null EPA in the denominator.
COMPLETION_EPA_METRICS = {
    "air_epa_per_completion": "sum(comp_air_epa) / count(*)",
    "yac_epa_per_completion": "sum(comp_yac_epa) / count(*)",
}


def build_report(
    model: Model,
    name: str,
    season: int | None = None,
    cutoffs: Mapping[str, float] | None = None,
) -> DataFrame:
    """Build a report's points for one season or all seasons. ``cutoffs`` overrides the defaults by pool name."""
    report = REPORTS[name]
    season_filter = (
        REGULAR_SEASON
        if season is None
        else f"{REGULAR_SEASON} AND season = {season:d}"
    )
    pool = POOLS.get(report.pool)
    if pool:
        df = get_qualified_players(
            model,
            replace(pool, cutoff=(cutoffs or {}).get(report.pool, pool.cutoff)),
            season_filter,
        )
    else:
        df = model.team_side_seasons.filter(season_filter)
    if report.axes.x in COMPLETION_EPA_METRICS:
        df = lookup(
            df,
            _aggregate_completion_epa(model.fact_play.filter(season_filter)),
            ["season", "player_id"],
        )

    with_labels = lookup(
        df.drop(*TEAM_LABEL_COLUMNS),
        model.dim_team.select("team_id", *TEAM_LABEL_COLUMNS),
        ["team_id"],
    )
    plot_options = {"volume": pool.volume, "ties": ["player_id"]} if pool else {}
    return assign_quadrants(
        with_labels.select(report.columns), report.axes, by=["season"], **plot_options
    ).points


def get_qualified_players(
    model: Model, pool: PlayerPool, season_filter: str = REGULAR_SEASON
) -> DataFrame:
    """Return the pool's player seasons that meet the volume threshold, based on their latest team's game count."""
    player_seasons, dim_player, team_seasons = model.tables(
        "player_seasons", "dim_player", "team_side_seasons"
    )
    pool_players = dim_player.filter(pool.membership).select(
        "player_id", *PLAYER_LABELS
    )
    candidates = lookup(
        player_seasons.filter(season_filter).drop(*PLAYER_LABELS),
        pool_players,
        ["player_id"],
        "inner",
    )
    join_keys = ["season", "season_type", "team_id"]
    game_counts = team_seasons.filter(season_filter).selectExpr(
        *join_keys, "games AS team_games"
    )
    return lookup(candidates, game_counts, join_keys, "inner").filter(
        col(pool.volume) >= pool.cutoff * col("team_games")
    )


def _aggregate_completion_epa(fact: DataFrame) -> DataFrame:
    completions = fact.filter(
        f"play_type = 'pass' AND complete_pass = 1 AND {NOT_TWO_POINT}"
    )
    return completions.groupBy(
        "season", col("passer_player_id").alias("player_id")
    ).agg(*to_aliased_columns(COMPLETION_EPA_METRICS))


def get_latest_completed_weeks(dim_game: DataFrame) -> DataFrame:
    """Return each season's latest regular-season ``week`` with a completed game, or null if there is none."""
    return dim_game.groupBy("season").agg(
        expr("max(week) FILTER (WHERE game_type = 'REG' AND is_completed) AS week")
    )


def latest_completed_week(spark: SparkSession, location: str) -> DataFrame:
    """Return each regular season's latest week with a completed game, for the reports' data freshness label."""
    return get_latest_completed_weeks(open_model(spark, location).dim_game)


def qb_epa_cpoe(
    spark: SparkSession,
    location: str,
    cutoff: float = POOLS["qb"].cutoff,
    season: int | None = None,
) -> DataFrame:
    """Compare qualified quarterbacks by CPOE and passing EPA per play."""
    return build_report(
        open_model(spark, location), "qb_epa_cpoe", season, {"qb": cutoff}
    )


def qb_air_vs_yac(
    spark: SparkSession,
    location: str,
    cutoff: float = POOLS["qb"].cutoff,
    season: int | None = None,
) -> DataFrame:
    """Compare qualified quarterbacks by air EPA and yards-after-catch EPA per completion."""
    return build_report(
        open_model(spark, location), "qb_air_vs_yac", season, {"qb": cutoff}
    )


def rb_efficiency(
    spark: SparkSession,
    location: str,
    cutoff: float = POOLS["rb"].cutoff,
    season: int | None = None,
) -> DataFrame:
    """Compare qualified running backs by EPA per carry and rushing success rate."""
    return build_report(
        open_model(spark, location), "rb_efficiency", season, {"rb": cutoff}
    )


def wr_role_efficiency(
    spark: SparkSession,
    location: str,
    cutoff: float = POOLS["wr"].cutoff,
    season: int | None = None,
) -> DataFrame:
    """Compare qualified wide receivers by target share and EPA per target."""
    return build_report(
        open_model(spark, location), "wr_role_efficiency", season, {"wr": cutoff}
    )


def te_role_efficiency(
    spark: SparkSession,
    location: str,
    cutoff: float = POOLS["te"].cutoff,
    season: int | None = None,
) -> DataFrame:
    """Compare qualified tight ends by target share and EPA per target."""
    return build_report(
        open_model(spark, location), "te_role_efficiency", season, {"te": cutoff}
    )


def team_epa(
    spark: SparkSession, location: str, season: int | None = None
) -> DataFrame:
    """Compare teams by offensive and defensive EPA per play."""
    return build_report(open_model(spark, location), "team_epa", season)


def team_success_rate(
    spark: SparkSession, location: str, season: int | None = None
) -> DataFrame:
    """Compare teams by offensive and defensive success rate."""
    return build_report(open_model(spark, location), "team_success_rate", season)


def offense_epa_vs_success(
    spark: SparkSession, location: str, season: int | None = None
) -> DataFrame:
    """Compare offenses by EPA per play and success rate."""
    return build_report(open_model(spark, location), "offense_epa_vs_success", season)


def defense_epa_vs_success(
    spark: SparkSession, location: str, season: int | None = None
) -> DataFrame:
    """Compare defenses by EPA per play and success rate allowed. Lower is better on both axes."""
    return build_report(open_model(spark, location), "defense_epa_vs_success", season)
