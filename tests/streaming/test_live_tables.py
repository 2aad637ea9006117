"""Test that live tables converge to the same result regardless of batching or interrupted runs."""

import os

import pytest
from pyarrow import parquet

from hashmark.operators.curation import curate
from hashmark.plans.model import open_model
from hashmark.plans.silver import PLAYS
from hashmark.sources.inbox import Inbox
from hashmark.streaming.arrivals import maintain_play_register, summarize_play_arrivals
from hashmark.streaming.plays import (
    maintain_silver_plays,
    maintain_team_efficiency,
    compute_team_efficiency,
)
from hashmark.streaming.quality import maintain_quality_metrics
from hashmark.streaming.results import maintain_game_results, summarize_game_results
from tests.support.compare import assert_same_rows, rows_of
from tests.support.disturb import stopped_after_writing
from tests.support.league import (
    DAY_1,
    DAY_2,
    DAY_3,
    DEFAULT_ROWS,
    carry,
    create_feed_df,
    create_feed_table,
    make_game,
    make_team,
    write_archive,
)

LAST_YEAR = {"season": 2023, "game_id": "G0"}
# The latest 2024 snapshot spans two batches, deletes play 2, and is followed by a late-arriving older snapshot.
# The 2023 season has two rows with null keys: one superseded and one current.
PLAY_BATCHES = [
    [
        carry(1, epa=1.0),
        carry(2, epa=9.0, posteam=""),
        carry(8, season=2023, game_id=None),
        carry(9, season=2023, game_id=None, ingest_date=DAY_2),
        carry(1, epa=5.0, ingest_date=DAY_2, **LAST_YEAR),
    ],
    [carry(1, epa=4.0, ingest_date=DAY_3), carry(9, game_id=None, ingest_date=DAY_3)],
    [
        carry(1, epa=2.0, ingest_date=DAY_3),
        carry(3, epa=1.0, success=1, ingest_date=DAY_3),
    ],
    [carry(2, week=24, home_wp_post=1.9, ingest_date=DAY_2)],
]


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that writes batches as files and returns an inbox reading one file per micro-batch."""
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()

    def write_batches(feed, batches):
        for batch_number, rows in enumerate(
            batches, start=len(os.listdir(inbox_dir)) + 1
        ):
            parquet.write_table(
                create_feed_table(feed, rows), inbox_dir / f"{batch_number}.parquet"
            )
            os.utime(
                inbox_dir / f"{batch_number}.parquet", (batch_number, batch_number)
            )
        return Inbox(
            spark,
            str(inbox_dir),
            create_feed_df(spark, feed, []).schema,
            files_per_batch=1,
        )

    return write_batches


@pytest.fixture
def stop_and_resume(arrive):
    """Provide a function that runs a job on one batch, crashes it during the second, and resumes it to completion."""

    def run_with_restart(job, feed, batches, table):
        job(arrive(feed, batches[:1]))
        with stopped_after_writing(table):
            job(arrive(feed, batches[1:2]))
        return job(arrive(feed, batches[2:])).read()

    return run_with_restart


@pytest.fixture
def teams(spark):
    return create_feed_df(spark, "teams", DEFAULT_ROWS["teams"])


def test_silver_plays_and_quarantine_match_batch_build(
    spark, stop_and_resume, teams, warehouse, tmp_path
):
    plays_df = stop_and_resume(
        lambda stream: maintain_silver_plays(stream, teams, warehouse),
        "pbp",
        PLAY_BATCHES,
        "silver/plays_quarantine",
    )
    model = open_model(
        spark,
        write_archive(
            tmp_path / "all", pbp=[row for rows in PLAY_BATCHES for row in rows]
        ),
    )
    assert rows_of(plays_df, "game_id", "play_id", "epa") == [
        ("G0", 1, 5.0),
        ("G1", 1, 2.0),
        ("G1", 3, 1.0),
    ]
    assert_same_rows(plays_df, model.plays)
    quarantine_df = warehouse.table("silver", PLAYS.quarantine_name).read()
    assert_same_rows(quarantine_df, curate(model.feed("pbp"), PLAYS.spec).quarantine)


def test_team_efficiency_retracts_corrected_and_deleted_plays(
    stop_and_resume, teams, warehouse
):
    efficiency_df = stop_and_resume(
        lambda stream: maintain_team_efficiency(stream, teams, warehouse),
        "pbp",
        PLAY_BATCHES,
        "live/team_efficiency",
    )
    assert rows_of(efficiency_df.filter("side = 'off'")) == [
        (2023, "REG", "off", "01", DAY_2, 1, 1, 5.0, 0.0),
        (2024, "REG", "off", "01", DAY_3, 1, 2, 1.5, 0.5),
    ]


def test_batch_does_not_read_files_from_later_batches(arrive, teams, warehouse):
    efficiency_table = maintain_team_efficiency(
        arrive("pbp", PLAY_BATCHES[:1]), teams, warehouse
    )
    with stopped_after_writing("live/team_efficiency"):
        maintain_team_efficiency(arrive("pbp", PLAY_BATCHES[1:]), teams, warehouse)
    assert rows_of(
        efficiency_table.read().filter("season = 2024 AND side = 'off'"),
        "plays",
        "epa_per_play",
    ) == [(1, 4.0)]


def test_late_arriving_older_snapshot_rewrites_no_files(arrive, teams, warehouse):
    files_before = (
        maintain_team_efficiency(arrive("pbp", PLAY_BATCHES[2:3]), teams, warehouse)
        .read()
        .inputFiles()
    )
    assert (
        maintain_team_efficiency(arrive("pbp", PLAY_BATCHES[3:]), teams, warehouse)
        .read()
        .inputFiles()
        == files_before
    )


def test_replayed_batch_is_counted_once(stop_and_resume, warehouse):
    metrics_df = stop_and_resume(
        lambda stream: maintain_quality_metrics(stream, warehouse),
        "pbp",
        PLAY_BATCHES,
        "live/quality_metrics",
    )
    assert rows_of(metrics_df.filter("season = 2024")) == [
        (2024, DAY_1, 2, 0, 0, 1, 0, 0),
        (2024, DAY_2, 1, 0, 1, 0, 0, 1),
        (2024, DAY_3, 4, 1, 0, 0, 0, 0),
    ]


def test_play_register_flags_late_and_deleted_plays(stop_and_resume, warehouse):
    register_df = stop_and_resume(
        lambda stream: maintain_play_register(stream, warehouse),
        "pbp",
        PLAY_BATCHES,
        "live/play_register",
    )
    assert rows_of(summarize_play_arrivals(register_df)) == [
        (2023, "G0", 1, DAY_2, DAY_2, 1, False, False),
        (2024, "G1", 1, DAY_1, DAY_3, 2, False, False),
        (2024, "G1", 2, DAY_1, DAY_2, 2, False, True),
        (2024, "G1", 3, DAY_3, DAY_3, 1, True, False),
    ]


def test_game_results_apply_out_of_order_corrections(stop_and_resume, warehouse):
    batches = [
        [
            make_game(home_score=27, ingest_date=DAY_3),
            make_game(home_score=30, ingest_date=DAY_3),
            make_game(game_id=None),
        ],
        [make_game(home_score=None), make_game(game_id="withdrawn", away_score=None)],
        [make_game(ingest_date=DAY_2)] * 2,
    ]
    games_df = stop_and_resume(
        lambda stream: maintain_game_results(stream, warehouse),
        "schedules",
        batches,
        "live/game_results",
    )
    assert rows_of(summarize_game_results(games_df)) == [
        ("G1", DAY_1, DAY_3, DAY_2, 27, 17, 3),
        ("withdrawn", DAY_1, DAY_1, None, None, None, 0),
    ]


def test_teams_only_change_recomputes_only_affected_seasons(
    spark, arrive, teams, warehouse, tmp_path
):
    batch = [carry(1), carry(1, posteam="CCC", **LAST_YEAR)]
    updated_teams = [*DEFAULT_ROWS["teams"], make_team("CCC", "03")]
    model = open_model(
        spark, write_archive(tmp_path / "all", pbp=batch, teams=updated_teams)
    )
    inbox = arrive("pbp", [batch])
    efficiency_df = compute_team_efficiency(model.fact_play)
    for job, expected_df in [
        (maintain_silver_plays, model.plays),
        (maintain_team_efficiency, efficiency_df),
    ]:
        unaffected_files = {
            path
            for path in job(inbox, teams, warehouse).read().inputFiles()
            if "season=2024" in path
        }
        actual_df = job(inbox, model.feed("teams"), warehouse).read()
        assert_same_rows(actual_df, expected_df)
        assert set() < unaffected_files < set(actual_df.inputFiles())


def test_batch_does_not_rewrite_quarantine_partitions_of_other_seasons(
    arrive, teams, warehouse
):
    quarantine_table = warehouse.table("silver", PLAYS.quarantine_name)
    maintain_silver_plays(arrive("pbp", [[carry(None, **LAST_YEAR)]]), teams, warehouse)
    files_before = set(quarantine_table.read().inputFiles())
    maintain_silver_plays(arrive("pbp", [[carry(None)]]), teams, warehouse)
    assert set() < files_before < set(quarantine_table.read().inputFiles())


def test_single_game_batch_rewrites_one_bucket(arrive, warehouse):
    season_games = [make_game(game_id=f"G{i}") for i in range(40)]
    files_before = set(
        maintain_game_results(arrive("schedules", [season_games]), warehouse, buckets=4)
        .read()
        .inputFiles()
    )
    games_df = maintain_game_results(
        arrive("schedules", [[make_game(home_score=3, ingest_date=DAY_2)]]), warehouse
    ).read()
    assert (len(files_before), len(files_before.difference(games_df.inputFiles()))) == (
        4,
        1,
    )
    assert rows_of(summarize_game_results(games_df).groupBy("home_score").count()) == [
        (3, 1),
        (24, 39),
    ]
