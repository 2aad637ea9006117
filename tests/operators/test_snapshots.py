import pytest

from hashmark.operators import snapshots
from hashmark.operators.curation import TableSpec, curate
from hashmark.operators.snapshots import as_of, get_latest_snapshot
from hashmark.runtime import literal_table
from tests.support.compare import collect_values
from tests.support.league import DAY_1, DAY_2

SCHEMA = "season int, ingest_date date, id string"
HISTORY = [
    (2023, DAY_1, "old season"),
    (2024, DAY_1, "deleted"),
    (2024, DAY_2, "current"),
]


@pytest.mark.parametrize("most_broadcast", [1, 500])
def test_selects_latest_snapshot_per_scope(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(snapshots, "MAX_BROADCAST_SNAPSHOTS", most_broadcast)
    latest = get_latest_snapshot(literal_table(spark, HISTORY, SCHEMA), ["season"])
    assert collect_values(latest, "id") == ["current", "old season"]


def test_selects_latest_snapshot_globally_without_scope(spark):
    history = literal_table(spark, HISTORY, SCHEMA)
    assert collect_values(get_latest_snapshot(history), "id") == ["current"]
    assert collect_values(get_latest_snapshot(as_of(history, DAY_1)), "id") == [
        "deleted",
        "old season",
    ]


def test_null_scope_value_forms_its_own_group(spark):
    history = literal_table(
        spark, [(None, DAY_1, "older"), (None, DAY_2, "newer")], SCHEMA
    )
    assert collect_values(get_latest_snapshot(history, ["season"]), "id") == ["newer"]


@pytest.mark.parametrize("scope", [[], ["season"]])
def test_empty_history_returns_no_rows(spark, scope):
    assert get_latest_snapshot(literal_table(spark, [], SCHEMA), scope).isEmpty()


@pytest.mark.parametrize("scopes", [1, 300, 500, 501, 5_000, 10_000, 10_001])
def test_handles_any_number_of_scopes_with_distinct_dates(spark, scopes):
    columns = [
        "id DIV 2 AS scope",
        "id % 2 AS is_newest",
        "date_from_unix_date(id DIV 2 + id % 2) AS ingest_date",
    ]
    history = spark.range(2 * scopes).selectExpr(*columns)
    for latest in (
        get_latest_snapshot(history, ["scope"]),
        curate(history, TableSpec(["scope"], ["scope"])).clean,
    ):
        assert collect_values(latest, "is_newest") == [1] * scopes
