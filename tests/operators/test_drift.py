import math

from pyspark.sql.types import StructType

from hashmark.operators.drift import conform_to_schema, restore_rescued, merge_schemas
from hashmark.runtime import literal_table
from tests.support.compare import rows_of


def test_merge_schemas_keeps_first_column_casing_and_type(spark):
    schemas = map(StructType.fromDDL, ["id long, yards double", "YARDS int, down int"])
    assert merge_schemas(schemas) == StructType.fromDDL(
        "id long, yards double, down int"
    )


def test_type_mismatch_rescues_only_non_null_values(spark):
    df = literal_table(spark, [(7, 1), (None, 2)], "yards int, id long")
    conformed = conform_to_schema(
        df, StructType.fromDDL("id long, yards double, down int")
    )
    assert rows_of(conformed) == [(1, None, None, '{"yards":7}'), (2, None, None, None)]


def test_rescued_values_are_restored_when_castable(spark):
    df = literal_table(
        spark,
        [(1, 7.9, 3), (2, 1e30, None), (3, math.nan, 4)],
        "id int, play double, yards int",
    )
    conformed = conform_to_schema(
        df, StructType.fromDDL("id int, play long, yards double")
    )
    assert rows_of(
        restore_rescued(conformed, ["play", "yards", "absent"]), "id", "play", "yards"
    ) == [
        (1, 7, 3.0),
        (2, None, None),
        (3, None, 4.0),
    ]
