"""Run NumPy and Arrow code over a text column inside Spark tasks, in slices of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hashmark.functions.expressions import quoted
from hashmark.runtime import configure, files, scratch_folder

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that a slice of empty texts is also bounded.
ROW_BYTES = 128
# Each batch sent to Python has several copies in off-heap memory, which Spark cannot spill.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 * SLICE_BYTES)}

# Takes non-null texts and returns one sequence per output column, with one value per text.
TextFunction = Callable[[pa.LargeStringArray], Sequence]


def sanitize_text(col_name: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(quoted(col_name)).cast("string"), lit("")))


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.LargeStringArray]:
    """Yield consecutive slices of whole texts, each at most ``max_bytes`` in size excluding its first text."""
    texts = texts.cast(pa.large_string())
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy() + ROW_BYTES)
    slice_starts = np.flatnonzero(np.diff(cumulative_bytes // max_bytes, prepend=-1))
    for start, stop in pairwise([*slice_starts, len(texts)]):
        yield texts[start:stop]


def text_udf(
    spark: SparkSession, func: TextFunction, schema: str
) -> Callable[[Column], Column]:
    """Wrap ``func`` in an Arrow UDF that returns a struct matching ``schema``.

    ``func`` is broadcast, so any model it references must be of bounded size. Each worker deserializes it once and
    reuses it across tasks.
    """
    prepare_executors(spark)
    broadcast_func = spark.sparkContext.broadcast(func)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    @arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for text_slice in iter_text_slices(texts):
            columns = [
                _to_arrow_array(values, field.type)
                for values, field in zip(
                    broadcast_func.value(text_slice), fields, strict=True
                )
            ]
            chunks.append(pa.StructArray.from_arrays(columns, fields=fields))
        return pa.concat_arrays(chunks)

    return process_batch


def with_text_columns(
    documents: DataFrame, func: TextFunction, schema: str, text: str = "text"
) -> DataFrame:
    """Add the columns that ``func`` derives from each text. Only the text column is sent to Python."""
    result = text_udf(documents.sparkSession, func, schema)(sanitize_text(text))
    return documents.withColumns(
        {name: result[name] for name in StructType.fromDDL(schema).names}
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build one list per text, where list i contains ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@cache
def prepare_executors(spark: SparkSession) -> None:
    """Cap the Arrow batch size and ship this package via shared storage, so executors do not need it installed."""
    configure(spark, BATCH_SETTINGS)
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # The package was imported from an archive, which the executors already have.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = files.qualify_path(spark, f"{scratch_folder(spark, package_dir.name)}.zip")
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def _to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
