"""The insults and target groups in this module are synthetic test data."""

import random
from itertools import combinations

import numpy as np
import pytest

from hashmark.llm.toxicity import fit_toxicity_model
from hashmark.runtime import literal_table
from tests.llm.corpus import to_arrow_array, create_documents_df, prose

# Each insult is toxic only when paired with its target group, an interaction that a linear model cannot represent.
TOXIC_PAIRS = [{"vermin", "zorbs"}, {"plague", "quuxes"}]


def remark(seed):
    rng = random.Random(seed)
    terms = rng.sample(
        ["vermin", "zorbs", "plague", "quuxes"], rng.choice([0, 0, 0, 1, 2, 2])
    )
    return " ".join([prose(seed, rng.randint(20, 200)), *terms]), int(
        set(terms) in TOXIC_PAIRS
    )


def fit(spark, examples, **options):
    labels_df = literal_table(
        spark, enumerate(label for _, label in examples), "doc_id bigint, toxic int"
    )
    return fit_toxicity_model(
        create_documents_df(spark, [text for text, _ in examples]), labels_df, **options
    )


def test_factors_learn_interactions_that_linear_model_misses(spark):
    train_examples = [remark(seed) for seed in range(1200)]
    texts, labels = zip(*map(remark, range(5000, 5600)), strict=True)

    def evaluate_accuracy(num_factors):
        (scores,) = fit(spark, train_examples, factors=num_factors).scores(
            to_arrow_array(texts)
        )
        return np.mean((scores >= 0.5) == labels)

    assert evaluate_accuracy(8) >= 0.99 and evaluate_accuracy(0) <= 0.92


def test_forward_pass_matches_explicit_pairwise_sum(toxicity_model):
    model = toxicity_model
    (inputs,) = model.inputs(to_arrow_array([f"{prose(1)} you dolt, DOLT"]))
    entries = [(entry["row"], entry["value"]) for entry in inputs[0].as_py()]
    interaction_sum = sum(
        x * y * model.factors[a] @ model.factors[b]
        for (a, x), (b, y) in combinations(entries, 2)
    )
    assert len(entries) > 2
    assert model.forward(inputs)[0] == pytest.approx(
        model.bias + sum(x * model.weights[a] for a, x in entries) + interaction_sum
    )


def test_detects_insults_at_end_of_long_text(toxicity_model):
    clean_text = prose(7000, 20_000)
    (scores,) = toxicity_model.scores(
        to_arrow_array([clean_text, clean_text + " You DOLT!" * 10, ""])
    )
    assert scores[0] < 0.1 and scores[1] > 0.9 and scores[2] < 0.1


def test_max_terms_limits_vocabulary_size(spark):
    assert (
        len(fit(spark, [remark(seed) for seed in range(400)], max_terms=3).terms) == 3
    )
