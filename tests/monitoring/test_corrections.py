from datetime import date

import numpy as np
import pytest

from hashmark.monitoring.corrections import ROUNDING_TOLERANCE, restated_player_totals
from hashmark.plans.players import PLAYER_SEASON_KEYS, ROLE_MEASURES
from tests.support.compare import rows_of, run_library_query
from tests.support.league import DAY_1, DAY_2, carry, write_archive


def test_restatements_include_corrections_and_exclude_new_games(spark, tmp_path):
    previous_plays = [carry(1, 5, epa=0.1), carry(2, 3), carry(3, 1, epa=0.2)]
    current_plays = [
        carry(1, 6, epa=0.1),
        carry(2, 3, rusher_player_id="Q"),
        carry(3, 1, epa=0.2),
        carry(1, 80, game_id="G2"),
    ]
    archive_path = write_archive(
        tmp_path,
        pbp=previous_plays + [row | {"ingest_date": DAY_2} for row in current_plays],
    )
    restated_df = restated_player_totals(spark, archive_path, DAY_1)
    assert rows_of(
        restated_df, "player_id", "statistic", "value_then", "value_now", "difference"
    ) == [
        ("Q", "carries", 0, 1, 1),
        ("Q", "rushing_yards", 0, 3, 3),
        ("R", "carries", 3, 2, -1),
        ("R", "rushing_yards", 9, 7, -2),
    ]


def test_restatements_match_game_total_differences_between_dates(
    spark, rough_warehouse
):
    def aggregate_season_totals(games_pdf):
        unpivoted_pdf = games_pdf.melt(
            PLAYER_SEASON_KEYS, ROLE_MEASURES, "statistic"
        ).fillna({"season_type": "unknown"})
        return unpivoted_pdf.groupby([*PLAYER_SEASON_KEYS, "statistic"]).value.agg(
            lambda column: column.sum(skipna=False)
        )

    as_of_date = date(2026, 9, 29)
    previous_pdf, current_pdf = (
        run_library_query("player_game_totals", rough_warehouse, cutoff).to_pandas()
        for cutoff in (as_of_date, date.max)
    )
    previous_totals = aggregate_season_totals(previous_pdf).to_dict()
    current_totals = aggregate_season_totals(
        current_pdf[current_pdf.game_id.isin(previous_pdf.game_id)]
    ).to_dict()
    pairs = {
        key: (previous_totals.get(key, 0), current_totals.get(key, 0))
        for key in previous_totals | current_totals
    }
    expected = {
        key: pair
        for key, pair in pairs.items()
        if not np.isclose(*pair, 0, ROUNDING_TOLERANCE, equal_nan=True)
    }

    restated_rows = (
        restated_player_totals(spark, rough_warehouse, as_of_date)
        .fillna({"season_type": "unknown"})
        .collect()
    )
    assert (
        expected
        and {row[:4]: pytest.approx(row[4:6], nan_ok=True) for row in restated_rows}
        == expected
    )
