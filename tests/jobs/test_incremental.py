import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from hashmark.jobs.incremental import (
    PLAYER_TABLES,
    UpdateResult,
    read_snapshot_state,
    update_gold,
    update_players,
)
from hashmark.plans.model import open_model
from hashmark.sources.feeds import open_archive
from hashmark.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, rows_of
from tests.support.disturb import stopped_after_writing
from tests.support.league import (
    DAY_1,
    DAY_2,
    DAY_3,
    DEFAULT_ROWS,
    carry,
    player,
    make_team,
    write_archive,
)

LAST_YEAR = {"season": 2023, "game_id": "G0"}
PLAYS = [
    carry(1, rusher_player_id="W", defteam="CCC", **LAST_YEAR),
    carry(1),
    carry(2, rusher_player_id="Q"),
]
CORRECTED = {"pbp": [*PLAYS, carry(1, 9, ingest_date=DAY_2)]}
# Each case pairs a feed change with the seasons that must be rewritten for plays and for aggregates.
CHANGES = {
    "nothing": ({}, UpdateResult(set(), set())),
    "a new snapshot": (CORRECTED, UpdateResult({2024}, {2024})),
    "a late file": ({"pbp": [*PLAYS, carry(3)]}, UpdateResult({2024}, {2024})),
    "a snapshot without clean plays": (
        {"pbp": [*PLAYS, carry(None, ingest_date=DAY_2)]},
        UpdateResult({2024}, {2024}),
    ),
    "a game filed under two seasons": (
        {"pbp": [*PLAYS, carry(1, season=2023, ingest_date=DAY_2)]},
        UpdateResult({2023, 2024}, {2023, 2024}),
    ),
    "a new franchise id": (
        {"teams": [*DEFAULT_ROWS["teams"], make_team("CCC", "03")]},
        UpdateResult({2023}, {2023}),
    ),
    "a new position": (
        {"players": [player("Q", "QB"), player("R", "RB"), player("W", "TE")]},
        UpdateResult(set(), {2023}),
    ),
}


@pytest.fixture(scope="module")
def first_build(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("first")
    update_players(
        open_archive(spark, write_archive(base_dir / "feeds", pbp=PLAYS)),
        Warehouse(spark, str(base_dir / "stored")),
    )
    return base_dir / "stored"


@pytest.fixture
def built(first_build, warehouse):
    shutil.copytree(first_build, warehouse.root)
    return warehouse


def assert_matches_full_build(warehouse, archive_path):
    for name, expected_df in zip(
        PLAYER_TABLES,
        open_model(warehouse.spark, archive_path).tables(*PLAYER_TABLES),
        strict=True,
    ):
        assert_same_rows(warehouse.table("gold", name).read(), expected_df)


@pytest.mark.parametrize(("changes", "expected"), CHANGES.values(), ids=CHANGES)
def test_rewrites_only_affected_partitions(spark, built, tmp_path, changes, expected):
    def list_unaffected_files():
        paths = built.table("gold", "fact_play").read().inputFiles()
        return {
            path
            for path in paths
            if not any(f"season={season}" in path for season in expected.plays)
        }

    archive_path = write_archive(tmp_path / "feeds", **{"pbp": PLAYS, **changes})
    files_before = list_unaffected_files()
    assert update_players(open_archive(spark, archive_path), built) == expected
    assert list_unaffected_files() == files_before
    assert_matches_full_build(built, archive_path)


def test_rerun_completes_interrupted_update(spark, built, tmp_path):
    archive_path = write_archive(tmp_path / "feeds", **CORRECTED)
    with stopped_after_writing("gold/agg_player_game"):
        update_players(open_archive(spark, archive_path), built)
    assert read_snapshot_state(built) == {2023: (DAY_1, 1), 2024: None}

    update_players(open_archive(spark, archive_path), built)
    assert read_snapshot_state(built) == {2023: (DAY_1, 1), 2024: (DAY_2, 1)}
    assert_matches_full_build(built, archive_path)


def test_seasons_are_rebuilt_together_only_while_they_share_a_play_key(
    spark, warehouse, tmp_path
):
    plays = [carry(1, season=season, game_id="old") for season in (2001, 2002)] + [
        carry(1, season=2025)
    ]
    steps = [
        ([carry(2, season=2026)], {2001, 2002, 2025, 2026}),
        ([carry(3, season=2026, ingest_date=DAY_2)], {2026}),
        ([carry(3, season=2025, ingest_date=DAY_2)], {2025, 2026}),
        ([carry(1, season=2025, ingest_date=DAY_3)], {2025, 2026}),
        ([carry(4, season=2026, ingest_date=DAY_3)], {2026}),
    ]
    for step, (new_plays, expected) in enumerate(steps):
        plays += new_plays
        archive_path = write_archive(tmp_path / str(step), pbp=plays)
        assert (
            update_players(open_archive(spark, archive_path), warehouse).plays
            == expected
        )
        assert_same_rows(
            warehouse.table("gold", "fact_play").read(),
            open_model(spark, archive_path).fact_play,
        )


def test_does_not_read_plays_from_unaffected_seasons(spark, built, tmp_path):
    # Corrupt last season's stored plays and make its raw keys raise on evaluation, so any read fails the test.
    for path in Path(built.table("gold", "fact_play").rows_path()).glob(
        "season=2023/*.parquet"
    ):
        path.write_text("unreadable")
    feeds = open_archive(spark, write_archive(tmp_path / "feeds", **CORRECTED))
    fail_on_read_df = feeds("pbp").withColumn(
        "game_id", expr("if(season = 2023, raise_error('read'), game_id)")
    )
    assert update_gold(
        lambda name: fail_on_read_df if name == "pbp" else feeds(name), built
    ) == UpdateResult({2024}, {2024})
    team_seasons_df = (
        built.table("gold", "agg_team_season").read().filter("team_id = '01'")
    )
    assert rows_of(team_seasons_df, "season", "off_yards") == [(2023, 3), (2024, 9)]
