"""Tests for stat aggregation rules, using one game small enough to verify by hand."""

import pytest

from hashmark.plans.model import open_model
from tests.support.compare import collect_values
from tests.support.league import carry, make_play, write_archive


def make_dropback(play_id, yards, epa, **values):
    pass_fields = {
        "play_type": "pass",
        "pass": 1,
        "passer_player_id": "Q",
        "yards_gained": yards,
    }
    return make_play(
        play_id,
        **{**pass_fields, "epa": epa, "qb_epa": epa, "success": int(epa > 0), **values}
    )


def target(play_id, receiver, air_yards, epa, cpoe, yards=0, **values):
    return make_dropback(
        play_id,
        yards,
        epa,
        receiver_player_id=receiver,
        air_yards=air_yards,
        cpoe=cpoe,
        **values
    )


PLAYS = [
    target(
        1,
        "W",
        15,
        2.0,
        30,
        yards=25,
        complete_pass=1,
        passing_yards=25,
        receiving_yards=25,
    ),
    target(2, "W", 10, -0.5, -50, incomplete_pass=1),
    make_dropback(3, -7, -1.5, sack=1),
    carry(4, 12, rusher_player_id="Q", rush=0, epa=1.0, success=1) | {"pass": 1},
    carry(5, 10, epa=0.5, success=1),
    make_dropback(6, 0, -0.25, play_type="qb_spike", incomplete_pass=1) | {"pass": 0},
    carry(7, -1, rusher_player_id="Q", rush=0, play_type="qb_kneel", epa=-0.25),
    target(8, "W", 2, 1.0, None, yards=2, two_point_attempt=1),
    make_dropback(9, 0, 0.75, play_type="no_play", passer_player_id=None),
    target(10, "R", 5, -4.0, -70, interception=1),
    make_dropback(11, 30, 0.0, play_type=None, passer_player_id=None),
]
EXPECTED_PLAYER_STATS = {
    "Q": {
        "pass_plays": 5,
        "attempts": 4,
        "completions": 1,
        "sack_yards_lost": -7,
        "passing_air_yards": 30,
        "passing_epa": -4.25,
        "cpoe": -30,
        "carries": 2,
        "rushing_yards": 11,
        "rushes_10_plus": 1,
        "total_epa": -3.5,
        "target_share": 0,
        "catch_rate": None,
    },
    "W": {
        "targets": 2,
        "receptions": 1,
        "receiving_epa": 1.5,
        "target_share": 2 / 3,
        "air_yards_share": 25 / 30,
    },
    "R": {
        "carries": 1,
        "targets": 1,
        "scrimmage_yards": 10,
        "total_epa": -3.5,
        "yards_per_reception": None,
    },
}
EXPECTED_TEAM_STATS = {
    "AAA": {
        "off_plays": 6,
        "off_dropbacks": 5,
        "off_epa": -2.5,
        "off_successes": 3,
        "off_yards": 40,
        "off_explosives": 2,
        "off_turnovers": 1,
        "wins": 1,
        "point_differential": 7,
        "def_plays": None,
        "turnover_margin": None,
    },
    "BBB": {
        "def_plays": 6,
        "def_epa": -2.5,
        "def_takeaways": 1,
        "losses": 1,
        "off_plays": None,
    },
}


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    return open_model(spark, write_archive(tmp_path_factory.mktemp("game"), pbp=PLAYS))


def collect_stats(df, key, expected):
    return {
        row[key]: {name: row[name] for name in expected[row[key]]}
        for row in df.collect()
    }


def test_play_classification(model):
    assert collect_values(
        model.fact_play.filter("is_scrimmage_play = 1"), "play_id"
    ) == [1, 2, 3, 4, 5, 10]
    assert collect_values(model.fact_play.filter("is_explosive = 1"), "play_id") == [
        1,
        5,
        11,
    ]


def test_player_totals(model):
    assert (
        collect_stats(model.agg_player_game, "player_id", EXPECTED_PLAYER_STATS)
        == EXPECTED_PLAYER_STATS
    )


def test_team_totals(model):
    assert (
        collect_stats(model.agg_team_game, "team_abbr", EXPECTED_TEAM_STATS)
        == EXPECTED_TEAM_STATS
    )


def test_tables_expose_all_columns_to_downstream_jobs(model):
    column_counts = {
        "plays": 92,
        "fact_play": 94,
        "agg_player_game": 63,
        "agg_player_season": 61,
    }
    column_counts |= {"agg_team_game": 74, "agg_team_season": 72}
    assert {
        name: len(getattr(model, name).columns) for name in column_counts
    } == column_counts
