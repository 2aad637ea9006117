"""Column-level cleaning. Transformations ignore missing columns and preserve column order."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from hashmark.functions.expressions import with_column_exprs, quoted


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from ``df``."""
    missing = [name for name in dict.fromkeys(columns) if name not in df.columns]
    if missing:
        raise ValueError(
            f"missing columns: {', '.join(missing)}; found: {', '.join(df.columns)}"
        )


def cast_sql(name: str, types: Mapping[str, str]) -> str:
    """Return SQL that casts a column to its type in ``types``, or just the quoted name if it is not listed."""
    return (
        f"try_cast({quoted(name)} AS {types[name]})" if name in types else quoted(name)
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns by name. Integer casts truncate toward zero, and values that cannot be cast become null."""
    return with_column_exprs(
        df, {name: cast_sql(name, types) for name in df.columns if name in types}
    )


def blanks_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace empty strings with null. Whitespace-only strings are left unchanged."""
    return with_column_exprs(
        df,
        {name: f"nullif({quoted(name)}, '')" for name in columns if name in df.columns},
    )
