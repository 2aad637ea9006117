import pytest

from hashmark.runtime import literal_table
from tests.support.compare import rows_of
from tests.support.disturb import stopped_after_writing, stopped_inside_note

SCHEMA = "season int, name string"


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("gold", "names")
    table.replace(
        literal_table(spark, [(2022, "a"), (2023, "b"), (2024, "c")], SCHEMA),
        ["season"],
    )
    return table


def test_replace_drops_other_partitions_and_preserves_column_order(spark, table):
    table.replace(literal_table(spark, [(2024, "d")], SCHEMA), ["season"])
    assert rows_of(table.read()) == [(2024, "d")]


def test_empty_table_is_readable(spark, table):
    table.replace(literal_table(spark, [], SCHEMA), ["season"])
    assert (table.read().columns, table.read().count()) == (["season", "name"], 0)


def test_replace_seasons_clears_partitions_with_no_new_rows(spark, table):
    table.replace_seasons(
        literal_table(spark, [(2024, "d")], SCHEMA), [2023, 2024, 2025]
    )
    assert rows_of(table.read()) == [(2022, "a"), (2024, "d")]


def test_uncommitted_first_write_does_not_create_table(spark, warehouse):
    table = warehouse.table("gold", "names")
    with stopped_after_writing("gold/names"):
        table.replace(literal_table(spark, [(2024, "d")], SCHEMA))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_committed_rows_survive_task_failure_and_crash(spark, table):
    with pytest.raises(Exception, match="halfway"):
        table.replace(
            spark.range(8).selectExpr("if(id = 5, raise_error('halfway'), id) AS id")
        )
    with stopped_after_writing("gold/names"):
        table.replace(spark.range(1))
    assert rows_of(table.read()) == [(2022, "a"), (2023, "b"), (2024, "c")]


def test_self_overwrite_keeps_previous_version_readable(table):
    previous_df = table.read()
    table.replace(previous_df.filter("season = 2024"))
    assert (previous_df.count(), table.read().count()) == (3, 1)


def test_replace_does_not_overwrite_unmanaged_directory(spark, warehouse):
    unmanaged_table = warehouse.table("gold", "sales")
    spark.range(3).write.parquet(unmanaged_table.path)
    with pytest.raises(FileExistsError):
        unmanaged_table.replace(spark.range(1))
    assert spark.read.parquet(unmanaged_table.path).count() == 3


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_table_name_validation_prevents_path_traversal(warehouse, name):
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.table("gold", name)


def test_runs_are_numbered_from_one(warehouse):
    assert [warehouse.start_run() for _ in range(3)] == [1, 2, 3]


def test_crash_during_run_counter_write_does_not_reset_counter(warehouse):
    warehouse.start_run()
    with stopped_inside_note("_last_run"):
        warehouse.start_run()
    assert warehouse.start_run() == 2
