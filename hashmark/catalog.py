"""Registry of read-only queries by name. Each takes a Spark session and a warehouse or archive location."""

from collections.abc import Mapping
from datetime import date
from inspect import Parameter, signature

from pyspark.sql import DataFrame, SparkSession

from hashmark.analytics import (
    advanced,
    distributions,
    laterals,
    lineups,
    players,
    plays,
    teams,
)
from hashmark.jobs import gold, quality
from hashmark.models import archetypes, expectations, plus_minus, ratings
from hashmark.monitoring import (
    alerts,
    assumptions,
    conflicts,
    corrections,
    profiles,
    reconciliation,
)
from hashmark.plans import published
from hashmark.reports import adhoc, standing

STAR_SCHEMA = (
    published.dim_team,
    published.dim_player,
    published.dim_game,
    published.fact_play,
    published.passing_by_game,
    published.rushing_by_game,
    published.receiving_by_game,
    published.team_targets_by_game,
    published.agg_player_game,
    published.agg_player_season,
    published.agg_qb_season,
    published.agg_rb_season,
    published.agg_wr_te_season,
    published.side_by_game,
    published.agg_team_game,
    published.agg_team_season,
    gold.team_season_as_of,
)
REPORTS = (
    standing.qb_epa_cpoe,
    standing.qb_air_vs_yac,
    standing.rb_efficiency,
    standing.wr_role_efficiency,
    standing.te_role_efficiency,
    standing.team_epa,
    standing.team_success_rate,
    standing.offense_epa_vs_success,
    standing.defense_epa_vs_success,
    standing.latest_completed_week,
    adhoc.warehouse_sql,
    adhoc.mean_quadrants,
)
MONITORING = (
    quality.warning_metrics,
    alerts.snapshot_shrink_alert,
    alerts.quarantine_spike_alert,
    alerts.missed_run_alert,
    assumptions.assumption_checks,
    conflicts.duplicate_conflicts,
    corrections.play_corrections,
    corrections.restated_player_totals,
    profiles.column_profile,
    profiles.bronze_cardinalities,
    reconciliation.orphan_keys,
    reconciliation.score_reconciliation,
    reconciliation.tracking_reconciliation,
    reconciliation.published_stats_reconciliation,
)
ANALYTICS = (
    plays.drive_summary,
    plays.situational_splits,
    plays.passer_receiver_pairs,
    distributions.epa_quantiles,
    laterals.lateral_credit,
    players.season_leaders,
    players.player_careers,
    players.player_stints,
    players.weekly_qualifiers,
    players.teammate_networks,
    teams.team_rolling_form,
    teams.division_standings,
    lineups.snap_counts,
    lineups.on_off_epa,
    lineups.personnel_efficiency,
    lineups.frequent_lineups,
    advanced.tracking_season,
    advanced.charting_season,
)
MODELS = (
    ratings.opponent_adjusted_epa,
    ratings.elo_ratings,
    plus_minus.adjusted_plus_minus,
    expectations.expected_points_model,
    expectations.win_probability_model,
    expectations.completion_model,
    expectations.pass_tendency_model,
    archetypes.receiver_archetypes,
)

QUERIES = {
    query.__name__: query
    for query in (*STAR_SCHEMA, *REPORTS, *MONITORING, *ANALYTICS, *MODELS)
}
PARSERS = {int: int, int | None: int, float: float, str: str, date: date.fromisoformat}


def run_query(
    spark: SparkSession, name: str, location: str, overrides: Mapping[str, str]
) -> DataFrame:
    """Run a query by name. ``overrides`` maps its optional parameters to string values, parsed by annotated type."""
    parsers = {
        parameter.name: PARSERS[parameter.annotation]
        for parameter in signature(QUERIES[name]).parameters.values()
        if parameter.default is not Parameter.empty and parameter.annotation in PARSERS
    }
    if unknown_params := overrides.keys() - parsers.keys():
        raise ValueError(
            f"{name} has no parameter {min(unknown_params)!r}; it takes {', '.join(parsers) or 'none'}"
        )
    return QUERIES[name](
        spark,
        location,
        **{key: parsers[key](value) for key, value in overrides.items()},
    )
