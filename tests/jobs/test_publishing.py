import pytest

from hashmark.jobs.publishing import (
    inspect_catalog,
    register_tables,
    refresh_registrations,
)
from hashmark.runtime import literal_table
from tests.support.compare import rows_of


def test_new_session_reads_current_data_after_each_refresh(spark, warehouse):
    warehouse.table("silver", "teams").replace(
        literal_table(spark, [], "team_abbr string")
    )
    for plays in ([(2023, 1), (2024, 2)], [(2025, 3)]):
        warehouse.table("gold", "fact_play").replace(
            literal_table(spark, plays, "season int, play_id int"), ["season"]
        )
        assert list(register_tables(warehouse, "league_")) == [
            "league_silver.teams",
            "league_gold.fact_play",
        ]
        assert (
            rows_of(
                spark.newSession().table("league_gold.fact_play"), "season", "play_id"
            )
            == plays
        )
    assert spark.table("league_silver.teams").isEmpty()


def test_does_not_drop_conflicting_managed_table(spark, warehouse):
    spark.sql("CREATE DATABASE taken_gold")
    spark.range(3).write.saveAsTable("taken_gold.dim_team")
    warehouse.table("gold", "dim_team").replace(spark.range(1))
    with pytest.raises(ValueError, match="is taken"):
        register_tables(warehouse, "taken_")
    assert spark.table("taken_gold.dim_team").count() == 3


def test_catalog_reports_description_grain_and_duplicate_keys(spark, warehouse):
    warehouse.table("bronze", "teams").replace(
        literal_table(spark, [("a",)] * 2, "team_id string")
    )
    warehouse.table("gold", "dim_game").replace(
        literal_table(spark, [], "game_id string")
    )
    warehouse.table("gold", "dim_team").replace(
        literal_table(spark, [], "team_id string")
    )
    registered = register_tables(warehouse, "described_")
    warehouse.table("gold", "dim_team").replace(
        literal_table(spark, zip([None, None, "a", "A"]), "team_id string")
    )
    refresh_registrations(warehouse)

    assert rows_of(
        inspect_catalog(spark, registered),
        "qualified_name",
        "grain",
        "row_count",
        "repeated_keys",
    ) == [
        ("described_bronze.teams", None, 2, None),
        ("described_gold.dim_game", "game_id", 0, 0),
        ("described_gold.dim_team", "team_id", 4, 1),
    ]
    assert spark.catalog.getTable("described_gold.dim_team").description.endswith(
        "One row per team_id."
    )
