"""Python workers receive texts in size-limited batches, and batch boundaries do not affect results."""

import pyarrow as pa
import pytest

from hashmark.llm import cross_entropy, simhash
from hashmark.llm.tasks import BATCH_SETTINGS, SLICE_BYTES, prepare_executors
from hashmark.llm.words import word_counts
from tests.llm.corpus import create_documents_df, prose
from tests.support.compare import collect_values
from tests.support.disturb import settings

OPERATORS = {
    "cross entropy": lambda df: cross_entropy.cross_entropy_difference(
        df, df.filter("doc_id < 10")
    ),
    "near duplicates": simhash.near_duplicate_groups,
    "word counts": word_counts,
}


def test_batch_size_is_bounded_without_splitting_long_texts(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes // SLICE_BYTES]})

    prepare_executors(spark)
    texts_df = spark.range(40, numPartitions=1).selectExpr(
        f"repeat('a', {SLICE_BYTES}) AS text"
    )
    batch_sizes = collect_values(
        texts_df.mapInArrow(measure_batch_sizes, "size bigint"), "size"
    )
    assert sum(batch_sizes) == 40 and max(batch_sizes) <= 9


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_when_groups_span_batches(spark, name):
    near_duplicates_df = create_documents_df(
        spark, [f"{prose(seed % 4, 400)} {seed}" for seed in range(40)]
    )
    expected = sorted(OPERATORS[name](near_duplicates_df).collect())
    with settings(spark, dict.fromkeys(BATCH_SETTINGS, "16")):
        assert sorted(OPERATORS[name](near_duplicates_df).collect()) == expected
