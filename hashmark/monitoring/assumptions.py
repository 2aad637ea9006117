"""Cross-column checks of the play-level assumptions behind the measures, which single-column checks cannot cover."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.operators.quality import count_violations
from hashmark.plans.model import open_model
from hashmark.plans.star import filter_scrimmage_plays

EPA_TOLERANCE = 1e-3
# Each rule passes for plays that it does not apply to, and fails when a required value is null.
ASSUMPTIONS = {
    "dropback_or_designed_run": "int(pass) + rush = 1",
    "pass_has_one_result": "play_type != 'pass' OR int(complete_pass) + incomplete_pass + interception + sack = 1",
    "pass_has_a_passer": "play_type != 'pass' OR passer_player_id IS NOT NULL",
    "run_has_a_rusher": "play_type != 'run' OR rusher_player_id IS NOT NULL",
    "catch_has_a_receiver": "complete_pass IS DISTINCT FROM 1 OR receiver_player_id IS NOT NULL",
    "catch_value_splits_into_throw_and_run": f"""
        complete_pass IS DISTINCT FROM 1 OR abs(comp_air_epa + comp_yac_epa - epa) <= {EPA_TOLERANCE}""",
    "success_means_positive_epa": "success = int(epa > 0)",
    "sides_are_the_teams_of_the_game": """
        posteam = home_team AND defteam = away_team OR posteam = away_team AND defteam = home_team""",
}


def assumption_checks(spark: SparkSession, location: str) -> DataFrame:
    """Count the scrimmage plays per season that violate each assumption the aggregates depend on."""
    return count_violations(
        filter_scrimmage_plays(open_model(spark, location).fact_play),
        ASSUMPTIONS,
        ["season"],
    )
