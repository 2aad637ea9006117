import pytest
from pyspark.errors import AnalysisException

from hashmark.operators.quadrants import Axes
from hashmark.plans.model import GOLD_TABLES
from hashmark.reports.adhoc import build_scatter, warehouse_sql
from hashmark.runtime import literal_table
from tests.support.compare import rows_of, collect_values
from tests.support.league import carry, write_archive


def test_scatter_logs_skipped_row_count(spark, caplog):
    df = literal_table(
        spark, [(1, "2"), (3, "n/a"), (None, "4")], "yards int, value string"
    )
    assert build_scatter(df, Axes("yards", "value")).count() == 1
    assert "skipped 2 rows" in caplog.text


def test_show_tables_lists_all_stored_tables(spark, rough_warehouse):
    table_names = collect_values(
        warehouse_sql(spark.newSession(), rough_warehouse, "SHOW TABLES"), "tableName"
    )
    assert {*GOLD_TABLES, "silver_plays_quarantine"} <= set(table_names)


def test_tables_are_isolated_by_location(spark, rough_warehouse, tmp_path):
    query = "SELECT count(*) FROM IDENTIFIER(:t)"
    small_archive = write_archive(tmp_path, pbp=[carry(1)])
    assert (
        warehouse_sql(spark, rough_warehouse, query, {"t": "gold.dim_player"}).first()[
            0
        ]
        > 3
    )
    assert (
        warehouse_sql(spark, small_archive, query, {"t": "dim_player"}).first()[0] == 3
    )
    with pytest.raises(AnalysisException, match="silver_plays"):
        warehouse_sql(spark, small_archive, "FROM silver.plays")


def test_resolves_layer_qualified_names_and_preserves_string_literals(spark, tmp_path):
    query = "SELECT 'gold.fact_play', gold.fact_play.play_id /* it's fine */ FROM `GOLD`.fact_play"
    assert rows_of(
        warehouse_sql(spark, write_archive(tmp_path, pbp=[carry(1)]), query)
    ) == [("gold.fact_play", 1)]
