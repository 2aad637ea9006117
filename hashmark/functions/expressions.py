"""Helpers for column definitions given as ``name: SQL expression`` mappings."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_aliased_columns(exprs: Mapping[str, str]) -> list[Column]:
    """Return one aliased column per expression, for use in ``select`` or ``agg``."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in exprs.items()]


def sum_exprs(names: Iterable[str]) -> dict[str, str]:
    """Map each column name to an expression that sums it."""
    return {name: f"sum({quoted(name)})" for name in names}


def ratio_exprs(ratios: Mapping[str, tuple[str, str]]) -> dict[str, str]:
    """Build division expressions that return null for a zero or null denominator."""
    return {
        name: f"try_divide({numerator}, {denominator})"
        for name, (numerator, denominator) in ratios.items()
    }


def all_true(conditions: Iterable[str]) -> str:
    """Build a SQL predicate that is true if all conditions are true and false otherwise, never null."""
    return (
        " AND ".join(f"(({condition}) IS TRUE)" for condition in conditions) or "true"
    )


def all_not_null(exprs: Iterable[str]) -> str:
    """Build a SQL predicate that is true if all the expressions are non-null."""
    return " AND ".join(f"{expr} IS NOT NULL" for expr in exprs)


def differing_fields(left: str, right: str, names: Iterable[str]) -> str:
    """Build a SQL array of the field ``names`` that differ between two structs. Null equals null, and NaN equals NaN."""
    diff_exprs = [
        f"if({left}.{quoted(name)} <=> {right}.{quoted(name)}, '', {name!r})"
        for name in names
    ]
    return f"array_remove(array({', '.join(diff_exprs)}), '')"


def contains_identifier(sql: str, name: str) -> bool:
    """Return whether ``name`` occurs in the SQL text as a whole word, ignoring case."""
    return bool(re.search(rf"(?<!\w){re.escape(name)}(?!\w)", sql, re.IGNORECASE))


def with_column_exprs(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Replace existing columns in place and append new ones, all in a single projection."""
    if not exprs:
        return df
    aliased_exprs = {name: f"{sql} AS {quoted(name)}" for name, sql in exprs.items()}
    if aliased_exprs.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *aliased_exprs.values())
    return df.selectExpr(
        *({name: quoted(name) for name in df.columns} | aliased_exprs).values()
    )
