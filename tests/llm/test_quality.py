import numpy as np
import pytest

from hashmark.llm import word_vectors
from hashmark.llm.quality import fit_temperature, drop_low_quality, fit_network
from hashmark.llm.training import sigmoid
from hashmark.llm.word_vectors import (
    DIMENSIONS,
    WINDOW,
    compute_context_sums,
    fit_word_vectors,
    build_index_vectors,
)
from hashmark.llm.words import hash_words
from tests.llm.corpus import to_arrow_array, create_documents_df, junk, prose, words_of
from tests.support.compare import collect_values


@pytest.mark.parametrize("partitions", [1, 5])
def test_context_vectors_match_brute_force(spark, partitions):
    texts = [None, "alone", *(prose(seed, 15) for seed in range(20))]
    num_buckets = 512
    indices, signs = build_index_vectors(num_buckets, DIMENSIONS)
    expected = np.zeros((num_buckets, DIMENSIONS))
    for text in texts:
        buckets = hash_words(to_arrow_array(words_of(text))) % num_buckets
        for i, bucket in enumerate(buckets):
            for neighbour in [
                *buckets[max(0, i - WINDOW) : i],
                *buckets[i + 1 : i + 1 + WINDOW],
            ]:
                np.add.at(expected[bucket], indices[:, neighbour], signs[:, neighbour])
    assert np.array_equal(
        compute_context_sums(
            create_documents_df(spark, texts).repartition(partitions),
            num_buckets,
            DIMENSIONS,
        ),
        expected,
    )


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = [
        "my small cat eats fish",
        "my small dog eats fish",
        "prices of oil rose sharply",
        *map(prose, range(50)),
    ]
    vectors = fit_word_vectors(create_documents_df(spark, texts * 5))
    cat, dog, oil = vectors.pooled(to_arrow_array(["cat", "dog", "oil"]))[
        :, :DIMENSIONS
    ]
    assert cat @ dog > 0.9 * cat @ cat > 2 * abs(cat @ oil)


def test_batched_pooling_matches_unbatched_pooling(quality_model, monkeypatch):
    texts = to_arrow_array([prose(1), junk(2)])
    unbatched = quality_model.vectors.pooled(texts)
    monkeypatch.setattr(word_vectors, "POOLING_WORDS", 7)
    assert quality_model.vectors.pooled(texts) == pytest.approx(unbatched, abs=1e-5)


def test_drops_unseen_low_quality_text_and_keeps_prose_of_any_length(
    spark, quality_model
):
    texts = [
        *(prose(1000 + size, size) for size in range(20, 3020, 50)),
        *map(junk, range(1000, 1060)),
    ]
    assert collect_values(
        drop_low_quality(create_documents_df(spark, texts), quality_model), "doc_id"
    ) == list(range(60))


def test_hidden_layer_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(1500, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(float)
    assert (
        np.mean(
            (fit_network(features[:1000], labels[:1000]).logits(features[1000:]) > 0)
            == labels[1000:]
        )
        > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 5000)
    labels = (rng.random(5000) < sigmoid(logits)).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
