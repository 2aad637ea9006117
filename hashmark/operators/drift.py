"""Handle schema drift by conforming files to one table schema without losing rows or values."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
)
from pyspark.sql.types import StructField, StructType

from hashmark.functions.expressions import quoted

SOURCE_FILE = "source_file"
INGESTED_AT = "ingested_at"
RESCUED_DATA = "_rescued_data"
# Number of files from the same snapshot loaded before this row's file; 0 unless the file arrived late.
LOAD_ID = "_load"
LINEAGE_COLUMNS = (SOURCE_FILE, INGESTED_AT, LOAD_ID, RESCUED_DATA)


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge schemas case-insensitively, keeping the position, casing and type of each column's first occurrence."""
    fields = {}
    for schema in schemas:
        for field in schema:
            fields.setdefault(
                field.name.lower(), StructField(field.name, field.dataType)
            )
    return StructType(list(fields.values()))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto the columns of ``schema``, followed by ``_rescued_data``.

    Missing columns and columns with a mismatched type are set to null. Mismatched values are not cast, but
    move to ``_rescued_data``, a JSON object keyed by column name that is null when nothing was rescued.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    null_columns, mismatched_columns = {}, []
    for field in schema:
        source_type = source_types.get(field.name.lower())
        if source_type != field.dataType:
            null_columns[field.name] = lit(None).cast(field.dataType)
            if source_type is not None:
                mismatched_columns.append(quoted(field.name))

    rescued_json = lit(None).cast("string")
    if mismatched_columns:
        rescued_json = nullif(
            to_json(struct(*mismatched_columns), {"ignoreNullFields": "true"}),
            lit("{}"),
        )
    return df.withColumns({**null_columns, RESCUED_DATA: rescued_json}).selectExpr(
        *map(quoted, schema.names), RESCUED_DATA
    )


def rescued_value(name: str, dtype: str) -> Column:
    """Return a column's rescued value as ``dtype``, or null if it is missing or cannot be cast."""
    return try_variant_get(try_parse_json(RESCUED_DATA), f"$['{name}']", dtype)


def restore_rescued(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Fill nulls in ``columns`` with their rescued values, cast to each column's type."""
    types = {name: dtype for name, dtype in df.dtypes if name in columns}
    return df.withColumns(
        {
            name: coalesce(quoted(name), rescued_value(name, dtype))
            for name, dtype in types.items()
        }
    )
