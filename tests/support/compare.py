"""Compare results as multisets of rows, and compute expected results from the library's DuckDB SQL."""

from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hashmark.crosscheck import SqlLibrary
from tests.support.league import ALL_FEEDS

SQL_LIBRARY = SqlLibrary()


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting the given SQL expressions."""
    rows = (frame.selectExpr(*columns) if columns else frame).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_values(frame: DataFrame, column: str) -> list:
    """Collect the values of one SQL expression, sorted with nulls first."""
    return [value for (value,) in rows_of(frame, column)]


def run_duckdb(statement: str, archive_dir: str, through: date = date.max) -> pa.Table:
    """Run SQL in DuckDB over an archive's feeds as of the ingest date ``through`` (inclusive)."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in ALL_FEEDS:
            path = Path(archive_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path}' WHERE ingest_date <= DATE '{through}'"
            )
        return connection.sql(statement).to_arrow_table()


def run_library_query(
    name: str, archive_dir: str, through: date = date.max
) -> pa.Table:
    """Run the named query from the SQL library in DuckDB and return its result."""
    return run_duckdb(SQL_LIBRARY.statement(name), archive_dir, through)


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring order and allowing for floating-point error."""
    actual_table = _normalize_table(actual.toArrow())
    expected_table = _normalize_table(
        expected.toArrow() if isinstance(expected, DataFrame) else expected
    )
    assert {f.name: f.type for f in actual_table.schema} == {
        f.name: f.type for f in expected_table.schema
    }
    assert actual_table.num_rows == expected_table.num_rows
    for name in actual_table.column_names:
        if pa.types.is_floating(actual_table[name].type):
            assert (
                actual_table[name].is_null().equals(expected_table[name].is_null())
            ), f"the nulls in {name} differ"
            np.testing.assert_allclose(
                actual_table[name].to_numpy(),
                expected_table[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        else:
            assert actual_table[name].equals(expected_table[name]), f"{name} differs"


def _normalize_table(table: pa.Table) -> pa.Table:
    fields = [
        pa.field(
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sort_fields = sorted(
        fields, key=lambda field: (pa.types.is_floating(field.type), field.name)
    )
    return table.cast(pa.schema(fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
