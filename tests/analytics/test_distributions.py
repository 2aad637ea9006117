from bisect import bisect_left, bisect_right
from collections import defaultdict

from hashmark.analytics.distributions import PERCENTILES, epa_quantiles
from tests.support.compare import SQL_LIBRARY, run_duckdb

FINITE_EPA_PLAYS = f"SELECT * FROM ({SQL_LIBRARY.statement('clean_plays')}) WHERE is_scrimmage_play AND isfinite(epa)"


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, rough_warehouse
):
    epa_by_group = defaultdict(list)
    for play in (
        run_duckdb(FINITE_EPA_PLAYS, rough_warehouse).sort_by("epa").to_pylist()
    ):
        for scope in (str(play["season"]), "all"):
            epa_by_group[scope, "dropback" if play["pass"] == 1 else "run"].append(
                play["epa"]
            )

    estimates = {
        (row.scope, row.play_kind): row
        for row in epa_quantiles(spark, rough_warehouse).collect()
    }
    assert estimates.keys() == epa_by_group.keys()
    for group, values in epa_by_group.items():
        assert estimates[group].plays == len(values)
        tolerance = 0.001 * len(values) + 1
        for name, fraction in PERCENTILES.items():
            min_rank = bisect_left(values, estimates[group][name]) + 1
            max_rank = bisect_right(values, estimates[group][name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= fraction * len(values)
                <= max_rank + tolerance
            )
