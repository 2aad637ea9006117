import math
import re
from collections import Counter

import pytest

from hashmark.llm.cross_entropy import (
    PRIOR_WEIGHT,
    WORD_PRIOR,
    cross_entropy_difference,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted,
    junk,
    prose,
)
from tests.support.compare import collect_values
from tests.support.disturb import get_final_plan

TOKEN_PATTERN = r"[!-/:-@\[-`{-~]+|[^!-/:-@\[-`{-~\x20\x09-\x0D]+"


def extract_ngrams(text, order):
    """Return a (context, token) pair for each token and for the end-of-text marker."""
    padded = [*[None] * (order - 1), *re.findall(TOKEN_PATTERN, text or ""), None]
    return [
        (tuple(padded[i - order + 1 : i]), padded[i])
        for i in range(order - 1, len(padded))
    ]


def reference_cross_entropy(text, training_texts, target_size, vocab_size, order):
    ngrams = [ngram for doc in training_texts for ngram in extract_ngrams(doc, order)]
    ngram_counts = Counter(
        (context[skip:], token) for context, token in ngrams for skip in range(order)
    )
    context_counts = Counter(
        context[skip:] for context, _ in ngrams for skip in range(order)
    )
    scale = target_size / max(len(ngrams), 1)
    losses = []
    for context, token in extract_ngrams(text, order):
        likelihood = 1 / vocab_size
        for suffix in (context[skip:] for skip in reversed(range(order))):
            weight = PRIOR_WEIGHT if suffix else WORD_PRIOR * vocab_size
            likelihood = (scale * ngram_counts[suffix, token] + weight * likelihood) / (
                scale * context_counts[suffix] + weight
            )
        losses.append(-math.log2(likelihood))
    return sum(losses) / len(losses)


@pytest.mark.parametrize(
    ("order", "sizes"), [(1, {}), (2, {}), (3, {"block_ngrams": 150, "max_fan_out": 3})]
)
def test_losses_match_leave_one_out_reference(spark, order, sizes):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed % 9, 30) for seed in range(12)),
        *map(junk, range(3)),
    ]
    corpus_df = create_documents_df(spark, texts)
    vocab_size = len({token for text in texts for _, token in extract_ngrams(text, 1)})
    scored_df = cross_entropy_difference(
        corpus_df, corpus_df.filter("doc_id % 2 = 0"), order, **sizes
    )
    for row, text in zip(collect_sorted(scored_df), texts, strict=True):
        other_docs = {
            doc_id: doc for doc_id, doc in enumerate(texts) if doc_id != row.doc_id
        }
        target_docs = [doc for doc_id, doc in other_docs.items() if doc_id % 2 == 0]
        target_size = sum(len(extract_ngrams(doc, 1)) for doc in target_docs)
        target_loss, corpus_loss = (
            reference_cross_entropy(text, docs, target_size, vocab_size, order)
            for docs in (target_docs, other_docs.values())
        )
        assert row[1:] == pytest.approx(
            (
                row.doc_id % 2 == 0,
                len(extract_ngrams(text, 1)),
                target_loss,
                corpus_loss,
                target_loss - corpus_loss,
            )
        )


def test_unlabelled_documents_similar_to_target_score_lowest(spark):
    corpus_df = create_documents_df(
        spark, [*map(prose, range(150)), *map(junk, range(150, 180))]
    )
    scores = [
        row.score
        for row in collect_sorted(
            cross_entropy_difference(corpus_df, corpus_df.filter("doc_id < 100"))
        )
    ]
    assert sum(score > max(scores[100:150]) for score in scores[150:]) >= 20


def test_scores_are_zero_when_target_matches_no_documents(plain_corpus):
    scored_df = cross_entropy_difference(
        plain_corpus.filter("doc_id < 2"), plain_corpus.filter("doc_id >= 2")
    )
    assert [row.score for row in scored_df.collect()] == [0, 0]


def test_texts_are_shuffled_once_and_nothing_is_broadcast(plain_corpus):
    plan = get_final_plan(cross_entropy_difference(plain_corpus, plain_corpus))
    assert "ReusedExchange" in plan and "Broadcast" not in plan
    assert "Exchange hashpartitioning(block" not in plan


def test_skewed_key_is_spread_across_partitions_without_changing_scores(plain_corpus):
    skewed_df = plain_corpus.selectExpr("greatest(doc_id, 150) AS doc_id", "text")
    expected_df, actual_df = (
        cross_entropy_difference(df, df.filter("doc_id <= 150"))
        for df in (plain_corpus, skewed_df)
    )
    assert collect_values(actual_df, "score") == collect_values(expected_df, "score")
    assert (
        len(set(collect_values(actual_df.filter("in_target"), "spark_partition_id()")))
        > 1
    )
