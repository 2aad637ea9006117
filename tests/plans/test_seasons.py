"""Tests for the cost of recording a season in the manifest."""

from hashmark.plans.seasons import SeasonManifest
from hashmark.sources.warehouse import Table
from tests.support.compare import rows_of
from tests.support.league import DEFAULT_ROWS, carry, create_feed_df


def test_matchups_are_deduplicated_before_exploding_teams(
    spark, warehouse, monkeypatch
):
    plans, replace_seasons = [], Table.replace_seasons

    def record_and_replace(table, df, seasons):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        replace_seasons(table, df, seasons)

    monkeypatch.setattr(Table, "replace_seasons", record_and_replace)
    plays = create_feed_df(spark, "pbp", [carry(1), carry(2), carry(3, posteam="")])
    manifest = SeasonManifest(warehouse.table("ledgers", "plays"))
    with manifest.rebuilding(
        plays, create_feed_df(spark, "teams", DEFAULT_ROWS["teams"]), {2024}
    ):
        assert rows_of(manifest.table.read(), "team_abbr", "team_id") == [
            (None, None),
            ("AAA", "01"),
            ("BBB", "02"),
        ]
    assert "Aggregate" in plans[0].partition("Generate explode")[2]
