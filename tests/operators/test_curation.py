import math
from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hashmark.operators.curation import TableSpec, clean_rows, count_rejects, curate
from hashmark.runtime import literal_table
from tests.support.compare import rows_of
from tests.support.league import DAY_1, DAY_2

SCHEMA = "id double, season int, week double, team string, ingest_date date"
SPEC = TableSpec(
    keys=["id"],
    scope=["season"],
    blanks=["team"],
    casts={"id": "bigint", "week": "int"},
    rules={"week_in_range": "week BETWEEN 1 AND 23"},
)
HISTORIES = st.lists(
    st.tuples(
        st.sampled_from([None, 1.0, 1.5, 2.0, 3.0, math.inf]),
        st.sampled_from([2023, 2024]),
        st.sampled_from([None, 0.5, 1.0, 23.5, 24.0]),
        st.sampled_from([None, "", " ", "a", "B"]),
        st.sampled_from([DAY_1, DAY_2]),
    ),
    min_size=5,
    max_size=30,
)


def reference_curation(history):
    def nulls_first(row):
        return [(value is not None, value) for value in row]

    def try_cast_int(number):
        return int(number) if number is not None and math.isfinite(number) else None

    latest_dates = dict(sorted((season, day) for _, season, _, _, day in history))
    normalized = [
        (key, season, week, team or None, day)
        for key, season, week, team, day in history
    ]
    clean, quarantine, key_counts = [], [], Counter()
    for row in sorted(
        (row for row in normalized if row[-1] == latest_dates[row[1]]), key=nulls_first
    ):
        key, week = try_cast_int(row[0]), try_cast_int(row[2])
        key_counts[key] += 1
        if key is None:
            quarantine.append((*row, key_counts[key], "missing_key"))
        elif key_counts[key] > 1:
            quarantine.append((*row, key_counts[key], "duplicate_key"))
        elif week not in range(1, 24):
            quarantine.append((*row, 1, "failed_rule"))
        else:
            clean.append((key, row[1], week, *row[3:]))
    return clean, quarantine


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(rows=HISTORIES, partitions=st.integers(1, 4))
def test_every_latest_snapshot_row_is_clean_or_quarantined(spark, rows, partitions):
    history = literal_table(spark, rows, SCHEMA).repartition(partitions)
    clean, quarantine = reference_curation(rows)
    assert tuple(map(rows_of, curate(history, SPEC))) == (clean, quarantine)
    assert (
        rows_of(clean_rows(history, SPEC))
        == rows_of(clean_rows(history, replace(SPEC, bulky=True)))
        == clean
    )


def test_valid_duplicate_does_not_replace_invalid_top_ranked_row(spark):
    history = literal_table(
        spark, [(1.0, 2024, 5.0, "a", DAY_1), (1.0, 2024, None, "a", DAY_1)], SCHEMA
    )
    clean, quarantine = curate(history, SPEC)
    assert clean.isEmpty()
    assert rows_of(quarantine, "week", "key_rank", "quarantine_reason") == [
        (None, 1, "failed_rule"),
        (5.0, 2, "duplicate_key"),
    ]


def test_drops_lineage_and_derives_columns_only_for_clean_rows(spark):
    rows = [
        (1.0, 2024, 5.0, "b", DAY_1, "first"),
        (1.0, 2024, 5.0, "a", DAY_1, "second"),
    ]
    history = literal_table(spark, rows, f"{SCHEMA}, source_file string")
    clean, quarantine = curate(
        history,
        replace(SPEC, derive=lambda df: df.selectExpr("*", "upper(team) AS name")),
    )
    assert rows_of(clean) == [(1, 2024, 5, "a", DAY_1, "A")]
    assert rows_of(quarantine) == [(1.0, 2024, 5.0, "b", DAY_1, 2, "duplicate_key")]


def test_counts_rejects_per_snapshot(spark):
    rows = [(1.0, 2024, 5.0, "a", day) for day in (DAY_1, DAY_2, DAY_2)]
    rows += [(math.nan, 2024, 5.0, "a", DAY_1), (2.0, 2024, 24.0, "a", DAY_1)]
    counts = count_rejects(literal_table(spark, rows, SCHEMA), SPEC)
    assert rows_of(counts) == [(2024, DAY_1, 3, 1, 0, 1), (2024, DAY_2, 2, 0, 1, 0)]


def test_raises_on_missing_columns_or_empty_keys(spark):
    with pytest.raises(ValueError, match="missing columns: id, ingest_date"):
        curate(literal_table(spark, [], "season int"), SPEC)
    with pytest.raises(ValueError, match="key column"):
        TableSpec(keys=[])
