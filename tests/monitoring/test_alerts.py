from datetime import date

from hashmark.monitoring.alerts import (
    check_schedule,
    flag_reject_spikes,
    flag_row_count_drops,
)
from hashmark.runtime import literal_table
from tests.support.compare import rows_of
from tests.support.league import DAY_1, DAY_2, DAY_3

SNAPSHOTS_SCHEMA = (
    "dataset string, stat_type string, season int, ingest_date date, row_count long"
)


def test_flags_row_count_drop_only_below_threshold(spark):
    snapshots = [
        ("teams", None, None, day, row_count)
        for day, row_count in {DAY_1: 100, DAY_2: 90, DAY_3: 80}.items()
    ]
    flagged_df = flag_row_count_drops(
        literal_table(spark, snapshots, SNAPSHOTS_SCHEMA), least_percent=90
    )
    assert rows_of(flagged_df, "ingest_date", "is_shrunk", "is_newest") == [
        (DAY_1, False, False),
        (DAY_2, False, False),
        (DAY_3, True, True),
    ]


def test_flags_spike_when_rejects_are_high_or_increase_sharply(spark):
    reject_counts = [
        (2023, DAY_1, 11),
        (2024, DAY_1, 2),
        (2024, DAY_2, 4),
        (2024, DAY_3, 9),
    ]
    rejects_df = literal_table(
        spark, reject_counts, "season int, ingest_date date, missing_key long"
    )
    rejects_df = rejects_df.selectExpr(
        "*", "0 AS duplicate_key", "0 AS failed_rule", "1000 AS row_count"
    )
    spikes_df = flag_reject_spikes(rejects_df, ["season"]).filter("is_spike")
    assert rows_of(spikes_df, "season", "ingest_date") == [(2023, DAY_1), (2024, DAY_3)]


def test_distinguishes_missed_run_from_empty_source(spark):
    ingestions = [("pbp", DAY_1), ("teams", date(2024, 9, 12)), ("pbp", DAY_3)]
    snapshots_df = literal_table(
        spark,
        [(dataset, None, None, day, 5) for dataset, day in ingestions],
        SNAPSHOTS_SCHEMA,
    )
    assert rows_of(check_schedule(snapshots_df, ["pbp", "teams"])) == [
        (DAY_1, "pbp", 5, "landed", 0),
        (DAY_1, "teams", 0, "empty", None),
        (DAY_2, "pbp", 0, "missed", 1),
        (DAY_2, "teams", 0, "missed", None),
        (DAY_3, "pbp", 5, "landed", 0),
        (DAY_3, "teams", 0, "empty", 4),
    ]
