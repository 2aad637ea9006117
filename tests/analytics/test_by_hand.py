"""Test the analytics queries on a small synthetic season against hand-calculated results."""

import pytest

from hashmark.catalog import QUERIES
from hashmark.jobs.gold import refresh_gold
from hashmark.jobs.silver import refresh_silver
from hashmark.plans.silver import TABLES
from hashmark.sources.feeds import open_archive
from hashmark.sources.warehouse import Warehouse
from tests.support.compare import rows_of
from tests.support.league import (
    GAME_DEFAULTS,
    DAY_2,
    carry,
    make_game,
    make_play,
    player,
    make_team,
    write_archive,
)

WEEK_2 = {"game_id": "G2", "week": 2}
BBB_POSSESSION = {"posteam": "BBB", "defteam": "AAA", "rusher_player_id": "S"}
STARTERS = ";".join("QRWabcdefgh")
RESERVES = ";".join("QRXabcdefgh")


def pass_play(play_id, receiver_id, yards, **values):
    """Build a pass play by passer Q, marked incomplete if ``yards`` is None or zero."""
    result = (
        {"complete_pass": 1, "receiving_yards": yards, "yards_gained": yards}
        if yards
        else {"incomplete_pass": 1}
    )
    player_fields = {"passer_player_id": "Q", "receiver_player_id": receiver_id}
    return make_play(
        play_id, **{"play_type": "pass", "pass": 1, **player_fields, **result, **values}
    )


def situation(drive, down, distance, yardline, epa):
    return {
        "fixed_drive": drive,
        "down": down,
        "ydstogo": distance,
        "yardline_100": yardline,
        "epa": epa,
    }


def participation_row(play_id, players, personnel, **values):
    lineups = {
        "offense_players": players,
        "defense_players": None,
        "offense_personnel": personnel,
    }
    return {
        **GAME_DEFAULTS,
        "play_id": play_id,
        "possession_team": "AAA",
        **lineups,
        **values,
    }


def tracking_row(stat_type, player_id, plays, **values):
    player_fields = {
        "player_gsis_id": player_id,
        "team_abbr": "AAA",
        "season_type": "REG",
    }
    return {
        **GAME_DEFAULTS,
        "stat_type": stat_type,
        **player_fields,
        "tracked_plays": plays,
        **values,
    }


def charting_row(stat_type, pfr_id, **values):
    return {**GAME_DEFAULTS, "stat_type": stat_type, "pfr_player_id": pfr_id, **values}


FEEDS = {
    "pbp": [
        carry(
            1,
            4,
            **situation(1, 1, 10, 60, 1.0),
            success=1,
            drive_time_of_possession="1:05"
        ),
        pass_play(
            2,
            "W",
            36,
            **situation(1, 2, 6, 56, 3.0),
            success=1,
            comp_air_epa=2.0,
            comp_yac_epa=1.0
        ),
        pass_play(3, "X", None, **situation(1, 1, 10, 20, -1.0)),
        pass_play(
            4, "W", 20, **situation(1, 2, 10, 20, 5.0), success=1, pass_touchdown=1
        ),
        carry(5, 2, **situation(2, 3, 3, 80, -2.0), **BBB_POSSESSION),
        make_play(
            6,
            play_type="punt",
            punt_attempt=1,
            fixed_drive=2,
            drive_time_of_possession="0:40",
            **BBB_POSSESSION
        ),
        carry(
            1,
            10,
            **situation(1, None, 10, 75, -3.0),
            fumble_lost=1,
            rush_touchdown=1,
            success=1,
            **WEEK_2
        ),
        carry(1, 7, season=2023, game_id="G0", posteam="OLD", defteam="ZZZ"),
    ],
    "schedules": [
        make_game(),
        make_game(home_score=10, away_score=10, **WEEK_2),
        make_game(game_id="G3", week=3, away_team=""),
    ],
    "teams": [
        make_team(*identifiers, team_division="North")
        for identifiers in [("AAA", "01"), ("OLD", "01"), ("BBB", "02")]
    ],
    "players": [
        player("Q", "QB", pfr_id="q"),
        player("R", "RB", pfr_id="r"),
        player("S", "RB", pfr_id="shared"),
        player("W", "WR", pfr_id="shared"),
    ],
    "participation": [
        participation_row(1, STARTERS, "11", defenders_in_box=8),
        participation_row(
            2, STARTERS[::-1], "11", defenders_in_box=6, was_pressure=True
        ),
        participation_row(3, RESERVES, None, was_pressure=False),
        participation_row(4, None, "11", was_pressure=False),
    ],
    "nextgen_stats": [
        tracking_row("rushing", "R", 1, efficiency=2.0, avg_time_to_los=3.0),
        tracking_row("rushing", "R", 3, efficiency=6.0, week=2, team_abbr="BBB"),
        tracking_row("rushing", "T", 0),
    ],
    "pfr_advstats": [
        charting_row("pass", "q", times_pressured=1.5),
        charting_row("rush", "r", rushing_yards_after_contact=3.0),
        charting_row("rush", "r", rushing_yards_after_contact=4.0, **WEEK_2),
        charting_row(
            "rush", "r", rushing_yards_after_contact=99.0, game_id="G9", week=24
        ),
        charting_row("rec", "shared", receiving_drop=1.0),
    ],
    "laterals": [
        {
            **GAME_DEFAULTS,
            "play_id": 4,
            "lateral_receiver_player_id": "R",
            "lateral_receiving_yards": 9,
        },
        *(
            {**GAME_DEFAULTS, "ingest_date": DAY_2, **lateral}
            for lateral in [
                {
                    "play_id": 1,
                    "lateral_rusher_player_id": "N",
                    "lateral_rushing_yards": -1,
                },
                {
                    "play_id": 2,
                    "lateral_receiver_player_id": "R",
                    "lateral_receiving_yards": 6,
                },
                {
                    "play_id": 2,
                    "lateral_receiver_player_id": "R",
                    "lateral_receiving_yards": 7,
                },
                {"play_id": 3, "lateral_receiving_yards": 5},
                {
                    "play_id": 4,
                    "lateral_rusher_player_id": "M",
                    "lateral_rushing_yards": 5,
                },
            ]
        ),
    ],
    "player_stats": [
        *[
            {
                **GAME_DEFAULTS,
                "season_type": "REG",
                "player_id": "R",
                "carries": 1,
                "rushing_yards": 5,
            }
        ]
        * 2,
        {
            **GAME_DEFAULTS,
            "season_type": "REG",
            "player_id": "R",
            "week": 2,
            "carries": 1,
            "rushing_epa": -0.5,
        },
        {
            **GAME_DEFAULTS,
            "season_type": "REG",
            "player_id": "R",
            "week": 24,
            "carries": 9,
        },
    ],
}

# Maps each query name to (filter condition, columns to compare, expected rows).
CASES = {
    "drive_summary": (
        "game_id != 'G0'",
        "game_id fixed_drive team_id start_yardline plays yards epa possession_sec outcome",
        [
            ("G1", 1, "01", 60, 4, 60, 8.0, 65, "touchdown"),
            ("G1", 2, "02", 80, 1, 2, -2.0, 40, "punt"),
            ("G2", 1, "01", 75, 1, 10, -3.0, None, "turnover"),
        ],
    ),
    "situational_splits": (
        "team_id = '01' AND down_label = 'all' AND 'all' IN (distance, field_zone)",
        "distance field_zone plays pass_rate epa_per_play explosive_rate",
        [
            ("all", "all", 4, 0.75, 2.0, 0.5),
            ("all", "own_half", 2, 0.5, 2.0, 0.5),
            ("all", "red_zone", 2, 1.0, 2.0, 0.5),
            ("long", "all", 3, 2 / 3, 5 / 3, 1 / 3),
            ("medium", "all", 1, 1.0, 3.0, 1.0),
        ],
    ),
    "weekly_qualifiers": (
        "season = 2024 AND player_id IN ('Q', 'R', 'X')",
        "player_id week team_id cutoff volume team_games qualifies",
        [
            ("Q", 1, "01", 6, 3, 1, False),
            ("Q", 2, "01", 6, 3, 2, False),
            ("R", 1, "01", 8, 1, 1, False),
            ("R", 2, "01", 8, 2, 2, False),
        ],
    ),
    "team_rolling_form": (
        "season = 2024",
        "team_id game_number recent_off_epa_per_play season_def_epa_per_play wins_so_far",
        [
            ("01", 1, 2.0, -2.0, 1),
            ("01", 2, 1.0, -2.0, 1),
            ("02", 1, -2.0, 2.0, 0),
            ("02", 2, -2.0, 1.0, 0),
        ],
    ),
    "division_standings": (
        "true",
        "team_abbr games wins losses ties point_differential win_pct opponent_win_pct division_rank",
        [
            ("AAA", 3, 2, 0, 1, 14, 2.5 / 3, 0.25, 1),
            ("BBB", 2, 0, 1, 1, -7, 0.25, 2.5 / 3, 2),
        ],
    ),
    "passer_receiver_pairs": (
        "true",
        "target_rank receiver_name targets receptions receiving_yards touchdowns epa_per_target passer_share",
        [(1, "Player W", 2, 2, 56, 1, 4.0, 2 / 3), (2, None, 1, 0, 0, 0, -1.0, 1 / 3)],
    ),
    "player_careers": (
        "player_id = 'R'",
        "first_season last_season seasons games franchises carries yards_per_carry team_targets catch_rate",
        [(2023, 2024, 2, 3, 1, 3, 7.0, 3, None)],
    ),
    "snap_counts": (
        "player_id IN ('Q', 'W', 'X')",
        "player_id side position games snaps team_snaps snap_share",
        [
            ("Q", "off", "QB", 1, 3, 3, 1.0),
            ("W", "off", "WR", 1, 2, 3, 2 / 3),
            ("X", "off", None, 1, 1, 3, 1 / 3),
        ],
    ),
    "on_off_epa": (
        "player_id IN ('Q', 'W')",
        "player_id plays_with plays_without epa_with epa_without epa_difference",
        [("Q", 3, 0, 1.0, None, None), ("W", 2, 1, 2.0, -1.0, 3.0)],
    ),
    "personnel_efficiency": (
        "true",
        "offense_personnel plays usage_rate pass_rate epa_per_play mean_box pressure_rate",
        [
            ("11", 3, 0.75, 2 / 3, 3.0, 7.0, 0.5),
            ("unknown", 1, 0.25, 1.0, -1.0, None, 0.0),
        ],
    ),
    "frequent_lineups": (
        "true",
        "lineup team_plays plays",
        [(STARTERS, 3, 2), (RESERVES, 3, 1)],
    ),
    "charting_season": (
        "true",
        "pfr_player_id player_id games pressure_rate yards_after_contact_per_carry receiving_drop drop_rate",
        [
            ("q", "Q", 1, 0.5, None, None, None),
            ("r", "R", 2, None, 3.5, None, None),
            ("shared", None, 1, None, None, 1.0, None),
        ],
    ),
    "tracking_season": (
        "true",
        "player_id team_id weeks tracked_plays efficiency avg_time_to_los avg_cushion",
        [("R", "02", 2, 4, 5.0, 3.0, None)],
    ),
    "tracking_reconciliation": (
        "true",
        "player_id week play_count tracked_plays difference status",
        [
            ("R", 1, 1, 1, 0, "match"),
            ("R", 2, 1, 3, -2, "mismatch"),
            ("S", 1, 1, None, None, "only_plays"),
            ("T", 1, None, 0, None, "only_tracking"),
        ],
    ),
    "orphan_keys": (
        "true",
        "check_name orphan_value row_count first_season",
        [
            ("away_team_abbr", "", 1, 2024),
            ("defteam", "ZZZ", 1, 2023),
            ("game_id", "G0", 1, 2023),
            ("receiver_player_id", "X", 1, 2024),
        ],
    ),
    "assumption_checks": (
        "violations > 0",
        "season rule_name rows_checked violations",
        [
            (2023, "sides_are_the_teams_of_the_game", 1, 1),
            (2024, "catch_value_splits_into_throw_and_run", 6, 1),
            (2024, "success_means_positive_epa", 6, 1),
        ],
    ),
    "lateral_credit": (
        "season = 2024",
        "player_id net_lateral_receiving net_lateral_rushing receiving_yards rushing_yards scrimmage_yards",
        [
            ("N", 0, -1, 0, -1, -1),
            ("Q", 0, 0, 0, 0, 0),
            ("R", 6, 1, 6, 15, 21),
            ("S", 0, 0, 0, 2, 2),
            ("W", -6, 0, 50, 0, 50),
            ("X", 0, 0, 0, 0, 0),
        ],
    ),
    "published_stats_reconciliation": (
        "player_id = 'R' AND season = 2024",
        "statistic play_value published_value status",
        [
            ("carries", 2, 2, "match"),
            ("rushing_epa", -2, -0.5, "match"),
            ("rushing_tds", 1, None, "only_plays"),
            ("rushing_yards", 14, 5, "mismatch"),
        ],
    ),
}


@pytest.fixture(scope="module")
def season(spark, tmp_path_factory):
    location = write_archive(tmp_path_factory.mktemp("season"), **FEEDS)
    warehouse = Warehouse(spark, location)
    refresh_gold(
        refresh_silver(open_archive(spark, location), warehouse, list(TABLES.values())),
        warehouse,
    )
    return location


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(spark, season, name):
    condition, columns, expected = CASES[name]
    rows = rows_of(QUERIES[name](spark, season).filter(condition), *columns.split())
    assert rows == list(map(pytest.approx, expected))


def test_player_stops_qualifying_when_threshold_exceeds_volume(spark, tmp_path):
    location = write_archive(
        tmp_path, pbp=[*map(carry, range(8)), carry(1, rusher_player_id="Q", **WEEK_2)]
    )
    rusher_df = QUERIES["weekly_qualifiers"](spark, location).filter("player_id = 'R'")
    assert rows_of(rusher_df, "week", "qualifies") == [(1, True), (2, False)]
