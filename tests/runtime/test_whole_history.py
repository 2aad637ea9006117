"""Tests that a task writing plays from every season does not buffer them for a sort."""

from dataclasses import replace

import pytest

from hashmark.jobs.gold import write_gold_tables
from hashmark.jobs.landing import LandingRequest, land_snapshots
from hashmark.jobs.silver import refresh_silver
from hashmark.plans.model import Model
from hashmark.plans.silver import PLAYS
from hashmark.sources.feeds import PBP, open_archive
from hashmark.streaming.bronze import ingest, initialize_table
from tests.support.compare import rows_of
from tests.support.disturb import settings
from tests.support.events import recorded_writers
from tests.support.league import carry, write_archive

SEASONS = range(1999, 2027)
UNSORTED = (len(SEASONS), 0)
SINGLE_TASK_CONF = {"spark.sql.files.minPartitionNum": "1"}


@pytest.fixture
def feeds(spark, tmp_path):
    plays = [carry(1, season=season, game_id=f"G{season}") for season in SEASONS]
    return open_archive(spark, write_archive(tmp_path / "feeds", pbp=plays))


def test_landing_does_not_sort(spark, feeds, raw, tmp_path):
    with recorded_writers(spark, tmp_path / "log") as tasks:
        raw.write(PBP, feeds("pbp"))
    assert max(tasks) == UNSORTED


def test_ingest_does_not_sort(spark, feeds, raw, warehouse, tmp_path):
    raw.write(PBP, feeds("pbp"))
    with settings(spark, SINGLE_TASK_CONF), recorded_writers(
        spark, tmp_path / "log"
    ) as tasks:
        ingest(raw, warehouse)
    assert {task for task in tasks if task[0] == len(SEASONS)} == {UNSORTED}


def test_ingest_with_rescued_values_does_not_sort(
    spark, feeds, raw, warehouse, tmp_path
):
    raw.write(
        replace(PBP, pinned_types={}),
        feeds("pbp").drop("goal_to_go").selectExpr("*", "1 AS goal_to_go"),
    )
    initialize_table(warehouse, "pbp", feeds("pbp").schema)
    with settings(spark, SINGLE_TASK_CONF), recorded_writers(
        spark, tmp_path / "log"
    ) as tasks:
        ingest(raw, warehouse)
    assert {task for task in tasks if task[0] == len(SEASONS)} == {UNSORTED}
    assert rows_of(warehouse.table("bronze", "pbp").read(), "goal_to_go") == [
        (None,)
    ] * len(SEASONS)
    assert rows_of(warehouse.feed("pbp"), "goal_to_go") == [(1.0,)] * len(SEASONS)


def test_fact_play_write_does_not_sort(spark, feeds, warehouse, tmp_path):
    with recorded_writers(spark, tmp_path / "log") as tasks:
        write_gold_tables(Model(spark, feeds), warehouse, ["fact_play"])
    assert max(tasks) == UNSORTED


def test_silver_plays_write_does_not_sort(spark, feeds, warehouse, tmp_path):
    with recorded_writers(spark, tmp_path / "log") as tasks:
        refresh_silver(feeds, warehouse, [PLAYS])
    assert {task for task in tasks if task[0] == len(SEASONS)} == {UNSORTED}


def test_backfill_does_not_sort(spark, feeds, raw, tmp_path):
    with recorded_writers(spark, tmp_path / "log") as tasks:
        land_snapshots(
            feeds, raw, LandingRequest("pbp", "all"), current_season=SEASONS[-1]
        )
    assert max(tasks) == UNSORTED


def test_ingest_with_new_column_does_not_sort(spark, feeds, raw, warehouse, tmp_path):
    raw.write(PBP, feeds("pbp"))
    initialize_table(warehouse, "pbp", feeds("pbp").drop("epa").schema)
    with settings(spark, SINGLE_TASK_CONF), recorded_writers(
        spark, tmp_path / "log"
    ) as tasks:
        ingest(raw, warehouse)
    assert {task for task in tasks if task[0] == len(SEASONS)} == {UNSORTED}
    assert rows_of(warehouse.feed("pbp"), "epa") == [(0.0,)] * len(SEASONS)
