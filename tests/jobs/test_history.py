import pytest
from pyspark.sql.functions import col

from hashmark.jobs.history import update_player_history
from hashmark.sources.feeds import open_archive
from tests.support.compare import assert_same_rows, run_library_query, collect_values
from tests.support.disturb import stopped_after_writing


@pytest.fixture(scope="module")
def snapshots(spark, rough_archive):
    return open_archive(spark, rough_archive)("players")


@pytest.fixture(scope="module")
def on_day(snapshots):
    """Return an ingest_date filter for each snapshot, oldest first."""
    return [
        col("ingest_date") == day
        for day in collect_values(
            snapshots.select("ingest_date").distinct(), "ingest_date"
        )
    ]


def test_incremental_updates_are_idempotent_and_match_full_history(
    snapshots, on_day, warehouse, rough_archive
):
    for condition in [*on_day, *on_day]:
        history = update_player_history(snapshots.filter(condition), warehouse)
    assert_same_rows(history.read(), run_library_query("player_history", rough_archive))


def test_late_arriving_snapshot_requires_all_snapshots(
    snapshots, on_day, warehouse, rough_archive
):
    update_player_history(snapshots.filter(~on_day[1]), warehouse)
    with pytest.raises(ValueError, match="pass all snapshots"):
        update_player_history(snapshots.filter(on_day[1]), warehouse)
    assert_same_rows(
        update_player_history(snapshots, warehouse).read(),
        run_library_query("player_history", rough_archive),
    )


def test_interrupted_update_preserves_earlier_versions(
    snapshots, on_day, warehouse, rough_archive
):
    update_player_history(snapshots.filter(~on_day[-1]), warehouse)
    with stopped_after_writing("gold/player_history"):
        update_player_history(snapshots.filter(on_day[-1]), warehouse)
    history = update_player_history(snapshots.filter(on_day[-1]), warehouse)
    assert_same_rows(history.read(), run_library_query("player_history", rough_archive))
