import shutil
from pathlib import Path

from hashmark.catalog import run_query
from hashmark.reports.standing import (
    latest_completed_week,
    qb_air_vs_yac,
    rb_efficiency,
)
from tests.support.compare import assert_same_rows, rows_of, collect_values
from tests.support.league import carry, make_game, player, write_archive


def test_qualifying_threshold_uses_team_games_not_player_games(spark, tmp_path):
    at_threshold = [carry(play_id) for play_id in range(12)]
    below_threshold = [
        carry(play_id, rusher_player_id="S", game_id="G2", week=2)
        for play_id in range(11)
    ]
    missing_team = [
        carry(play_id, rusher_player_id="T", game_id="G3", posteam="")
        for play_id in range(50)
    ]
    running_backs = [player(player_id, "RB") for player_id in "RST"]
    location = write_archive(
        tmp_path,
        pbp=at_threshold + below_threshold + missing_team,
        players=running_backs,
    )
    assert collect_values(rb_efficiency(spark, location, cutoff=6), "player_id") == [
        "R"
    ]


def test_latest_week_uses_only_completed_regular_season_games(spark, tmp_path):
    games = [
        make_game(game_id="played", week=3),
        make_game(game_id="under way", week=4, away_score=None),
        make_game(game_id="final", week=20, game_type="FINAL"),
        make_game(game_id="next year", season=2025, home_score=None, away_score=None),
    ]
    assert rows_of(
        latest_completed_week(spark, write_archive(tmp_path, schedules=games))
    ) == [(2024, 3), (2025, None)]


def test_single_season_report_prunes_other_partitions(spark, rough_warehouse, tmp_path):
    location = shutil.copytree(rough_warehouse, str(tmp_path / "copy"))
    # Corrupt the other seasons' files so that reading them would fail.
    for path in Path(location).glob("gold/*/*/season=*/*.parquet"):
        if path.parent.name != "season=2025":
            path.write_text("unreadable")
    season_report = run_query(spark, "qb_air_vs_yac", location, {"season": "2025"})
    assert not season_report.isEmpty()
    assert_same_rows(
        season_report, qb_air_vs_yac(spark, rough_warehouse).filter("season = 2025")
    )
