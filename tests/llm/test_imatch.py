import math
from collections import Counter

import numpy as np
import pytest
import xxhash

from hashmark.llm.imatch import (
    MIN_TERMS,
    SUBSETS,
    build_lexicon,
    in_subset,
    estimate_similarity,
    with_signatures,
)
from hashmark.llm.words import hash_words
from hashmark.runtime import literal_table
from tests.llm.corpus import (
    VOCABULARY,
    to_arrow_array,
    create_documents_df,
    collect_sorted,
    prose,
    words_of,
)

TEXTS = [
    None,
    "",
    "only rare words",
    "other rare words",
    *(prose(seed, 150) for seed in range(120)),
]
IDF_RANGE = (math.log(8), math.log(50))


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(create_documents_df(spark, TEXTS), *IDF_RANGE)


@pytest.fixture(scope="module")
def band():
    doc_frequencies = Counter(word for text in TEXTS for word in set(words_of(text)))
    return {
        word
        for word, count in doc_frequencies.items()
        if IDF_RANGE[0] <= math.log(len(TEXTS) / count) <= IDF_RANGE[1]
    }


def reference_signatures(text, lexicon_terms):
    terms = set(words_of(text))
    terms = terms & lexicon_terms if len(terms & lexicon_terms) >= MIN_TERMS else terms
    sorted_hashes = np.sort(hash_words(to_arrow_array(terms)).view(np.int64)).view(
        np.uint64
    )
    subsets = [
        sorted_hashes[in_subset(sorted_hashes, subset)].tobytes()
        for subset in range(SUBSETS)
    ]
    return [
        xxhash.xxh3_64_intdigest(content, seed) if content else None
        for seed, content in enumerate(subsets)
    ]


def compute_similarities(spark, lexicon, pairs):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    pairs_df = literal_table(spark, rows, "doc_id int, a string, b string")
    signatures_df = with_signatures(pairs_df, lexicon, {"a": "first", "b": "second"})
    return [
        row.alike
        for row in collect_sorted(
            signatures_df.withColumn("alike", estimate_similarity("first", "second"))
        )
    ]


@pytest.mark.parametrize("max_broadcast_terms", [10**6, 0])
def test_signatures_match_brute_force_with_broadcast_or_joined_lexicon(
    spark, lexicon, band, max_broadcast_terms
):
    rows = collect_sorted(
        with_signatures(
            create_documents_df(spark, TEXTS),
            lexicon,
            max_broadcast_terms=max_broadcast_terms,
        )
    )
    assert lexicon.size == len(band)
    unsigned_signatures = [
        [signature and signature % 2**64 for signature in row.signatures]
        for row in rows
    ]
    assert unsigned_signatures == [reference_signatures(text, band) for text in TEXTS]


def test_similarity_ignores_order_case_duplicates_and_terms_outside_idf_range(
    spark, lexicon
):
    text = TEXTS[10]
    variant = ", ".join(
        [*reversed(text.upper().split()), text, "unheardof", VOCABULARY[0]]
    )
    pairs = [(text, variant), (None, ""), (text, ""), ("one word", "another")]
    assert compute_similarities(spark, lexicon, pairs) == [1, 1, 0, 0]


@pytest.mark.parametrize("terms", [30, 300])
def test_similarity_approximates_jaccard_regardless_of_length(
    spark, lexicon, band, terms
):
    permutations = [
        np.random.default_rng(seed).permutation(sorted(band)) for seed in range(100)
    ]
    pairs = [
        (" ".join(words[:terms]), " ".join(words[terms // 3 : terms + terms // 3]))
        for words in permutations
    ]
    assert np.mean(compute_similarities(spark, lexicon, pairs)) == pytest.approx(
        0.5, abs=0.1
    )
