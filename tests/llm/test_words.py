from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hashmark.llm.tasks import iter_text_slices
from hashmark.llm.words import split_terms, split_tokens, split_words, word_counts
from tests.llm.corpus import to_arrow_array, create_documents_df, prose, words_of
from tests.support.compare import rows_of


def to_word_lists(words):
    flat_words = words.distinct.take(words.codes).to_pylist()
    return [flat_words[start:stop] for start, stop in pairwise(words.bounds)]


@given(st.lists(st.text("ab \n\x0b\x1c é🙂", max_size=12), min_size=2))
def test_words_do_not_cross_text_boundaries(texts):
    assert to_word_lists(split_words(to_arrow_array(texts)[1:])) == [
        words_of(text) for text in texts[1:]
    ]


@pytest.mark.parametrize(
    ("split", "expected"),
    [
        (split_tokens, ["Été", "!!", "it", "'", "s", "“so”"]),
        (split_terms, ["été", "it", "s", "so"]),
    ],
)
def test_punctuation_is_kept_in_tokens_and_dropped_from_terms(split, expected):
    assert to_word_lists(split(to_arrow_array(["Été!! it's “so”", ""]))) == [
        expected,
        [],
    ]


def test_slice_size_is_bounded_without_splitting_texts():
    texts = ["a" * size for size in (10, 5000, 0, 0, 300, 700, 0)]
    slices = [
        text_slice.to_pylist()
        for text_slice in iter_text_slices(to_arrow_array(texts), 1000)
    ]
    assert [text for text_slice in slices for text in text_slice] == texts
    assert max(sum(map(len, text_slice[1:])) for text_slice in slices) <= 1000


def test_word_counts_are_aggregated_across_documents(spark):
    texts = [None, *map(prose, range(20))]
    occurrences = Counter(word for text in texts for word in words_of(text))
    document_frequencies = Counter(
        word for text in texts for word in set(words_of(text))
    )
    actual = rows_of(
        word_counts(create_documents_df(spark, texts)), "n_documents", "n_occurrences"
    )
    assert actual == sorted(
        (document_frequencies[word], count) for word, count in occurrences.items()
    )
