"""Test that every query with a reference SQL implementation matches it on dirty input data."""

from datetime import date

import pytest

from hashmark.analytics import players, plays, teams
from hashmark.catalog import QUERIES
from hashmark.jobs import gold, history, incremental, landing, silver, weekly
from tests.support.compare import SQL_LIBRARY, assert_same_rows, run_library_query
from tests.support.disturb import LARGE_DATA_CONF, settings

JOBS = (
    landing.scheduled_landing,
    landing.history_backfill,
    landing.landing_audit,
    silver.silver_refresh,
    silver.silver_plays,
    silver.silver_games,
    silver.silver_players,
    silver.silver_teams,
    silver.silver_participation,
    silver.silver_plays_quarantine,
    silver.silver_games_quarantine,
    silver.silver_players_quarantine,
    silver.silver_teams_quarantine,
    silver.curate_table,
    gold.gold_refresh,
    gold.season_scope,
    incremental.incremental_refresh,
    history.player_history,
    weekly.weekly_report_run,
)


@pytest.mark.parametrize("name", [name for name in QUERIES if name in SQL_LIBRARY])
def test_query_on_stored_tables_matches_reference_sql(spark, rough_warehouse, name):
    assert_same_rows(
        QUERIES[name](spark, rough_warehouse), run_library_query(name, rough_warehouse)
    )


@pytest.mark.parametrize(
    "query",
    [
        players.player_stints,
        plays.passer_receiver_pairs,
        teams.team_rolling_form,
        teams.division_standings,
    ],
)
def test_order_dependent_queries_match_reference_sql_when_skewed_groups_are_split(
    spark, rough_warehouse, query
):
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "200"}):
        assert_same_rows(
            query(spark, rough_warehouse),
            run_library_query(query.__name__, rough_warehouse),
        )


def test_team_season_as_of_ignores_later_snapshots(spark, rough_warehouse):
    as_of_date = date(2026, 9, 20)
    expected = run_library_query("agg_team_season", rough_warehouse, through=as_of_date)
    assert_same_rows(
        gold.team_season_as_of(spark, rough_warehouse, as_of_date), expected
    )
