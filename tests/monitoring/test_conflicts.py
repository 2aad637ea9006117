from hashmark.monitoring.conflicts import duplicate_conflicts
from tests.support.compare import rows_of
from tests.support.league import carry, write_archive


def test_distinguishes_exact_from_conflicting_duplicates(spark, tmp_path):
    exact_duplicates = [carry(1)] * 3
    unique_or_null_key_rows = [carry(4), carry(None), carry(None)]
    conflicting_duplicates = [
        carry(2),
        carry(2, epa=1.0),
        carry(2, epa=1.0),
        carry(3),
        carry(3, epa=1.0, down=2),
    ]
    conflicts_df = duplicate_conflicts(
        spark,
        write_archive(
            tmp_path,
            pbp=exact_duplicates + conflicting_duplicates + unique_or_null_key_rows,
        ),
    )
    assert rows_of(conflicts_df) == [
        (2024, None, 2, 1),
        (2024, "down", 1, 1),
        (2024, "epa", 3, 2),
    ]
