"""Copy an archive and inject synthetic corrupted rows for testing."""

import math
import random
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet

from tests.support.league import ALL_FEEDS

PARTITION_COLUMNS = ("stat_type", "season", "ingest_date")
EDGE_CASE_VALUES = {
    pa.float64(): [None, None, math.nan, math.inf, -1.5, 300.0, 1e12],
    pa.int32(): [None, 0, 99],
    pa.int64(): [None, 0],
    pa.string(): [None, "", " x", "Ünï"],
    pa.bool_(): [None],
}


def inject_dirty_data(source: Path, target: Path) -> str:
    """Add exact repeats, differing copies, odd values, keys filed under two seasons and one hot key."""
    rng = random.Random(7)
    for name in ALL_FEEDS:
        table = parquet.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        fields = [
            field for field in table.schema if field.name not in PARTITION_COLUMNS
        ]
        for index in rng.sample(range(len(rows)), len(rows) // 20):
            field = rng.choice(fields)
            corrupted = {
                **rows[index],
                field.name: rng.choice(EDGE_CASE_VALUES[field.type]),
            }
            rows += rng.choice([[], [rows[index]], [rows[index], corrupted]])
            rows[index] = corrupted
        for row, other_row in zip(
            rng.sample(rows, 5), rng.sample(rows, 5), strict=True
        ):
            rows.append(
                {
                    **row,
                    **{
                        column: other_row[column]
                        for column in PARTITION_COLUMNS
                        if column in other_row
                    },
                }
            )
        rows += [max(rows, key=lambda row: row["ingest_date"])] * (len(rows) // 2)
        parquet.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )
    return str(target)
