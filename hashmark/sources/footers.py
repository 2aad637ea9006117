"""Infer Parquet schemas using Spark's own readers, so that any file system configured in Spark is supported."""

from collections.abc import Sequence

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, sha2
from pyspark.sql.types import StructType

# A Parquet file ends with its footer, the footer length as a little-endian 32-bit integer, and four magic bytes.
LENGTH_BYTES = ", ".join(f"substr(content, -{offset}, 1)" for offset in range(5, 9))
FOOTER_SQL = f"substr(content, -8 - int(conv(hex(concat({LENGTH_BYTES})), 16, 10)))"


def infer_common_schema(spark: SparkSession, paths: Sequence[str]) -> StructType | None:
    """Return the merged schema of the files at ``paths``, or None on a type conflict. Executors read only footers."""
    try:
        return spark.read.parquet(
            *paths,
            mergeSchema=True,
            recursiveFileLookup=True,
            pathGlobFilter="*.parquet",
        ).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return None


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list Parquet files with their ``path`` and ``content``. The content is only read if it is used."""
    return spark.read.load(
        list(paths), "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )


def count_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without transferring their paths out of the JVM."""
    return len(df._jdf.inputFiles())


def file_layouts(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return each file's ``path`` and ``layout``, a hash of its column names and types.

    Spark has no reader for just the end of a file, so this reads whole files, which are limited to 2 GB each.
    It is intended for files in which ``infer_common_schema`` found a type conflict.
    """

    @arrow_udf("string")
    def extract_schemas(footers: pa.Array) -> pa.Array:
        schemas = (
            parquet.read_schema(pa.BufferReader(footer))
            for footer in footers.to_pylist()
        )
        return pa.array(
            [
                repr([(field.name, str(field.type)) for field in schema])
                for schema in schemas
            ],
            pa.string(),
        )

    # The explode prevents Spark from buffering each whole file while the Python UDF parses its footer.
    footers_df = list_files(spark, paths).selectExpr(
        "path", f"explode(array({FOOTER_SQL})) AS footer"
    )
    return footers_df.select(
        "path", sha2(extract_schemas("footer"), 256).alias("layout")
    )
