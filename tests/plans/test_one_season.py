"""Tests for season aggregates, covering a trade, a tie, a missing score and a relocated franchise."""

import pytest

from hashmark.plans.model import open_model
from tests.support.compare import rows_of
from tests.support.league import make_game, make_play, make_team, write_archive

WEEK_2 = {"game_id": "G2", "week": 2}


def make_pass_plays(completions, attempts, **values):
    pass_fields = {"play_type": "pass", "passer_player_id": "Q", **values}
    results = ["complete_pass"] * completions + ["incomplete_pass"] * (
        attempts - completions
    )
    return [
        make_play(play_id, **pass_fields, **{result: 1})
        for play_id, result in enumerate(results)
    ]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    location = write_archive(
        tmp_path_factory.mktemp("season"),
        pbp=make_pass_plays(3, 3)
        + make_pass_plays(10, 40, posteam="BBB", defteam="AAA", **WEEK_2),
        schedules=[
            make_game(away_team="ABB", away_score=24),
            make_game(home_score=None, **WEEK_2),
        ],
        teams=[
            make_team("AAA", "01"),
            make_team("ABB", "02"),
            make_team("BBB", "02"),
            make_team("ZZZ", "03"),
            make_team("YYY", "03"),
        ],
    )
    return open_model(spark, location)


def test_traded_player_has_one_row_with_rates_from_season_totals(model):
    season = rows_of(
        model.agg_player_season, "player_id", "team_abbr", "games", "completion_pct"
    )
    assert season == [("Q", "BBB", 2, 13 / 43)]


def test_franchise_uses_current_abbreviation_or_first_alphabetically(model):
    assert rows_of(model.dim_team, "team_id", "team_abbr") == [
        ("01", "AAA"),
        ("02", "BBB"),
        ("03", "YYY"),
    ]


def test_game_with_one_missing_score_counts_as_played_but_has_no_result(model):
    records = rows_of(
        model.agg_team_season,
        "team_id",
        "games",
        "wins",
        "losses",
        "ties",
        "points_for_per_game",
    )
    assert records == [("01", 2, 0, 0, 1, 24 / 2), ("02", 2, 0, 0, 1, (24 + 17) / 2)]
