"""Operators that shuffle return the same rows when shuffle output is lost and recomputed."""

import pytest

from hashmark.llm import cross_entropy, packing, simhash
from tests.support.disturb import LARGE_DATA_CONF, simulate_shuffle_loss, settings

OPERATORS = {
    "cross entropy": lambda df, cutter: cross_entropy.cross_entropy_difference(
        df, df.filter("doc_id < 50")
    ),
    "near duplicates": lambda df, cutter: simhash.near_duplicate_groups(df),
    "packing": lambda df, cutter: packing.with_sequence_positions(
        packing.split_into_pieces(df, cutter), cutter.capacity
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_shuffle_loss(spark, plain_corpus, cutter, name):
    with settings(spark, LARGE_DATA_CONF):
        result_df = OPERATORS[name](plain_corpus, cutter)
        expected = sorted(result_df.collect())
        simulate_shuffle_loss(spark)
        assert sorted(result_df.collect()) == expected
