from hashmark.jobs.quality import get_warning_log_table
from hashmark.jobs.silver import refresh_table
from hashmark.operators.curation import TableSpec
from hashmark.runtime import literal_table
from tests.support.compare import rows_of
from tests.support.league import DAY_1, DAY_2

INJURIES = TableSpec(
    keys=["player"],
    casts={"days_out": "int"},
    rules={"known": "days_out >= 0"},
    warnings={"brief": "days_out < 365"},
)


def test_refresh_overwrites_custom_table_and_quarantine_and_logs_warnings(
    spark, warehouse
):
    schema = "player string, days_out string, ingest_date date"
    initial_rows = [("Q", "400", DAY_1), ("R", "soon", DAY_1)]
    valid_df, quarantine_df = refresh_table(
        warehouse, "injuries", literal_table(spark, initial_rows, schema), INJURIES
    )
    assert (rows_of(valid_df), rows_of(quarantine_df)) == (
        [("Q", 400, DAY_1)],
        [("R", "soon", DAY_1, 1, "failed_rule")],
    )

    all_snapshots_df = literal_table(spark, [*initial_rows, ("R", "7", DAY_2)], schema)
    valid_df, quarantine_df = refresh_table(
        warehouse, "injuries", all_snapshots_df, INJURIES
    )
    assert (rows_of(valid_df), rows_of(quarantine_df)) == ([("R", 7, DAY_2)], [])
    assert rows_of(
        get_warning_log_table(warehouse, "injuries").read(), "run_number", "violations"
    ) == [(1, 1), (2, 0)]
