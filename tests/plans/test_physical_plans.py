"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from hashmark.jobs.silver import silver_plays
from hashmark.operators.drift import conform_to_schema
from hashmark.operators.snapshots import get_latest_snapshot
from hashmark.plans import players, published, teams
from hashmark.plans.model import open_model
from hashmark.plans.star import filter_seasons
from tests.support.disturb import (
    LARGE_DATA_CONF,
    get_final_plan,
    recorded_shuffles,
    settings,
    get_shuffled_columns,
)
from tests.support.league import DATA_DIR, DAY_1, DAY_2, carry, create_feed_df


@pytest.fixture(scope="module")
def derived(spark):
    return open_model(spark, str(DATA_DIR / "sf0.001"))


def get_shuffle_keys(plan):
    """Return the first partitioning key of each shuffle, or an empty string if it has none."""
    return sorted(re.findall(r"\bExchange \w+\(?(\w*)", plan))


def test_plays_with_unique_keys_are_not_shuffled(derived):
    assert get_shuffle_keys(get_final_plan(derived.fact_play)) == ["team_abbr"]


def test_player_roles_use_one_pruned_scan_and_one_aggregation(derived):
    plan = get_final_plan(players.aggregate_roles(derived.fact_play))
    assert (plan.count("pbp.parquet"), get_shuffle_keys(plan)) == (
        1,
        ["season", "team_abbr"],
    )
    assert "play_desc" not in plan and "home_team" not in plan


def test_offense_and_defense_totals_share_one_scan(derived):
    assert (
        get_final_plan(teams.game_totals(derived.fact_play)).count("pbp.parquet") == 1
    )


def test_plans_avoid_python_udfs_and_nested_loop_joins(derived):
    plans = get_final_plan(derived.agg_player_season) + get_final_plan(
        derived.agg_team_season
    )
    assert not re.search("Python|NestedLoop|Cartesian", plans)


def test_season_filter_prunes_fact_table_partitions(spark, rough_warehouse):
    plan = get_final_plan(
        teams.aggregate_by_side(
            filter_seasons(open_model(spark, rough_warehouse).fact_play, [2026])
        )
    )
    assert re.search(r"PartitionFilters: \[[^\]]*season#\d+ = 2026", plan)


def test_superseded_snapshots_are_pruned_from_bronze(spark, warehouse):
    history = create_feed_df(
        spark, "pbp", [carry(1, ingest_date=day) for day in (DAY_1, DAY_2)]
    )
    warehouse.table("bronze", "pbp").replace(
        conform_to_schema(history, history.schema), ["season", "ingest_date"]
    )
    plan = get_final_plan(get_latest_snapshot(warehouse.feed("pbp"), ["season"]))
    assert re.search(rf"PartitionFilters: \[[^\]]*ingest_date#\d+ = {DAY_2}", plan)


@pytest.mark.parametrize("query", [silver_plays, published.fact_play])
def test_full_rows_shuffle_once_each_for_dedup_and_franchise_join_without_broadcast(
    spark, query
):
    with settings(spark, LARGE_DATA_CONF), recorded_shuffles() as shuffles:
        shuffles += get_shuffled_columns(query(spark, str(DATA_DIR / "sf0.001")))
    dedup_shuffles = [columns for columns in shuffles if {"_row", "_key_1"} <= columns]
    assert (
        len(dedup_shuffles),
        sum("play_desc" in columns for columns in shuffles),
    ) == (1, 1)


def test_role_and_team_totals_share_one_aggregation_without_broadcast(spark):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_final_plan(
            open_model(spark, str(DATA_DIR / "sf0.001")).agg_player_season
        )
    assert plan.count("posexplode") == 1 and not re.search(r"sum\(air_yards", plan)
