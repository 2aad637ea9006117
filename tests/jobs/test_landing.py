from datetime import date

import pytest

from hashmark.jobs.landing import (
    LandingError,
    LandingResult,
    LandingRequest,
    dry_run_landing,
    land_snapshots,
    get_season_for_date,
)
from hashmark.sources.feeds import PBP, open_archive
from tests.support.compare import rows_of
from tests.support.league import DAY_2, DAY_3, carry, write_archive


@pytest.fixture
def source(spark, tmp_path):
    plays = [
        carry(1),
        carry(2, ingest_date=DAY_2),
        carry(2, ingest_date=DAY_2),
        carry(3, season=1998),
    ]
    return open_archive(spark, write_archive(tmp_path / "source", pbp=plays))


@pytest.mark.parametrize(
    ("dataset", "seasons", "expected"),
    [
        ("pbp", "", [2024]),
        ("participation", "", [2023]),
        ("participation", "ALL", list(range(2016, 2024))),
        ("pbp", " 1998, 2010,,2025 ", [2010]),
        ("pfr_advstats", "2010", []),
        ("teams", "nonsense", [None]),
    ],
)
def test_requested_seasons_are_clamped_to_coverage(dataset, seasons, expected):
    assert [
        pull.season for pull in LandingRequest(seasons=seasons).pulls(dataset, 2024)
    ] == expected


def test_season_starts_on_thursday_after_first_monday_of_september():
    days = [date(2024, 2, 11), date(2024, 9, 4), date(2024, 9, 5)]
    assert [get_season_for_date(day) for day in days] == [2023, 2023, 2024]


def test_lands_latest_snapshot_idempotently_under_run_date(source, raw):
    for _ in range(2):
        assert land_snapshots(source, raw, LandingRequest("pbp", "all"), DAY_3) == [
            LandingResult("pbp", "completed", 26, 2)
        ]
    assert rows_of(raw.read(PBP), "play_id", "ingest_date") == [(2, DAY_3), (2, DAY_3)]


def test_dry_run_matches_landing_for_source_without_ingest_date(spark, source, raw):
    def read_without_ingest_date(name):
        return source(name).drop("ingest_date")

    assert rows_of(
        dry_run_landing(spark, read_without_ingest_date, [LandingRequest("pbp")], 2024)
    ) == [(1, "pbp", "completed", 1, 3)]
    assert land_snapshots(
        read_without_ingest_date, raw, LandingRequest("pbp"), DAY_3
    ) == [LandingResult("pbp", "completed", 1, 3)]


def test_dry_run_reports_missing_source_as_failed(spark, tmp_path):
    results_df = dry_run_landing(
        spark,
        open_archive(spark, str(tmp_path)),
        [LandingRequest("pbp, pfr_advstats", "2010")],
        2024,
    )
    assert rows_of(results_df, "dataset", "status") == [
        ("pbp", "failed"),
        ("pfr_advstats", "skipped"),
    ]


def test_warns_on_empty_dataset_and_skips_dataset_outside_coverage(source, raw, caplog):
    results = land_snapshots(
        source, raw, LandingRequest("pbp,pfr_advstats", "2010"), DAY_3
    )
    assert results == [
        LandingResult("pbp", "empty", 1, 0),
        LandingResult("pfr_advstats", "skipped"),
    ]
    assert "empty dataset: pbp" in caplog.text


def test_lands_remaining_datasets_before_raising_on_failures(source, raw):
    def flaky_source(name):
        if name == "players":
            raise ConnectionError("no answer")
        return source(name)

    with pytest.raises(LandingError, match="could not land injuries, players"):
        land_snapshots(
            flaky_source, raw, LandingRequest("injuries,players,teams"), DAY_3
        )
    assert rows_of(raw.inventory(), "dataset", "row_count") == [("teams", 2)]
