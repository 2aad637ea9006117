import os
import re
from collections import Counter
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hashmark.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    find_maximal_repeats,
    build_suffix_array,
    with_repetition_metrics,
)
from hashmark.llm.words import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_arrow_array,
    create_documents_df,
    collect_sorted,
    junk,
    prose,
    words_of,
)
from tests.support.compare import collect_values


def find_repeated_ngram_positions(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    ngram_counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(n)
    }


def brute_force(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    char_count = sum(map(len, words))
    repeated_word_count = len(find_repeated_ngram_positions(words, 5))
    repeated_fraction = sum(
        len(words[position]) for position in find_repeated_ngram_positions(words, 4)
    ) / max(char_count, 1)
    longest_repeat = next(
        n
        for n in range(len(words) + 1)
        if not find_repeated_ngram_positions(words, n + 1)
    )
    base_failed = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    counts = (
        len(words),
        char_count,
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        repeated_word_count,
    )
    return (
        *counts,
        base_failed,
        not base_failed and repeated_fraction <= 0.2 and longest_repeat <= 200,
        repeated_fraction,
        longest_repeat,
    )


def numbered(start, stop):
    return " ".join(f"w{number:04}" for number in range(start, stop))


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, -1]
    suffix_array, lcp_array = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    assert lcp_array.tolist() == [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in pairwise(suffix_array)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "é#\n", "bb "]), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_batch_metrics_match_per_text_brute_force(texts):
    *metrics, _ = RepetitionRules().measure(to_arrow_array(texts))
    assert list(zip(*metrics, strict=True)) == [brute_force(text) for text in texts]


def test_dataframe_metrics_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(5)), *map(junk, range(3)), prose(1)]
    assert [
        row[2:-1]
        for row in collect_sorted(
            with_repetition_metrics(create_documents_df(spark, texts))
        )
    ] == list(map(brute_force, texts))


def test_maximal_repeats_exclude_extendable_repeats():
    starts, lengths = find_maximal_repeats(
        split_words(to_arrow_array(["a b c x a b c y b c"]))
    )
    assert list(zip(starts, lengths, strict=True)) == [(0, 3), (4, 3), (8, 2)]


def test_spans_are_merged_and_use_code_point_offsets(spark):
    text = "🙂 é b c d  x é b c d é b c d"
    spans = collect_sorted(
        with_repetition_metrics(create_documents_df(spark, ["ü", text]).coalesce(1))
    )[1].repeated_spans
    assert [text[start:end] for start, end in spans] == ["é b c d", "é b c d é b c d"]


def test_thresholds_apply_independently_and_allow_boundary_values(spark):
    texts = [
        numbered(0, 10),
        numbered(0, 9),
        f"{numbered(0, 36)} {numbered(0, 4)}",
        f"{numbered(0, 35)} {numbered(0, 4)}",
        f"{numbered(0, 3000)} {numbered(0, 200)}",
        f"{numbered(0, 3000)} {numbered(0, 201)}",
    ]
    assert collect_values(
        drop_repetitive(create_documents_df(spark, texts)), "doc_id"
    ) == [0, 2, 4]
    assert collect_values(
        with_repetition_metrics(create_documents_df(spark, texts)).filter(
            "base_failed"
        ),
        "doc_id",
    ) == [1]
