"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a weight and a latent vector, and every pair of terms in a text adds the dot product of their vectors.
This captures interactions that a linear model cannot, such as an insult and a group mention that are only toxic
together.

A term's feature value is its log-scaled count with only mild length normalization, so a few insults are not diluted
in a long text. Only terms whose presence is associated with the label are selected as features, so long texts do not
accumulate noise either. Scoring takes a single pass with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, xxhash64

from hashmark.llm.tasks import to_list_array, with_text_columns
from hashmark.llm.training import Adam, sample_labelled_texts, minibatches, sigmoid
from hashmark.llm.words import (
    TokenizedTexts,
    distinct_per_text,
    hash_words,
    split_terms,
    sum_per_text,
)
from hashmark.runtime import materialize_measured

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 16_384
FACTORS = 8
# Terms are whole words plus their prefixes of these lengths, which approximate stems shared by inflected forms.
STEM_LENGTHS = (3, 4, 5, 7)
# In a text of this many words, a single occurrence of a term has an unscaled feature value of 1.
TYPICAL_WORD_COUNT = 250
# A term's scale rises from 0 to 1 as its association with the label increases between these z-scores.
CHANCE_DEVIATIONS, SURE_DEVIATIONS = 3.0, 9.0
STEPS, BATCH_ROWS, RATE = 500, 256, 0.1
# Precisions of the Gaussian priors (L2 regularization).
WEIGHT_PRIOR, FACTOR_PRIOR = 0.02, 1.0


@dataclass(frozen=True)
class FactorizationMachine:
    """A model over the vocabulary ``terms``, with one row per term in ``scales``, ``weights`` and ``factors``."""

    terms: pd.Index
    scales: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def inputs(self, texts: pa.LargeStringArray) -> list[pa.ListArray]:
        """Return each text's sparse features: the vocabulary index (``row``) and ``value`` of each known term."""
        words, term_hashes = _hash_terms(texts)
        vocab_indices = (
            self.terms.get_indexer(term_hashes.ravel())
            .astype(np.int32)
            .reshape(term_hashes.shape)[words.codes]
        )
        positions, variants = np.nonzero(vocab_indices >= 0)
        packed_keys, counts = np.unique(
            words.owners[positions] << 32 | vocab_indices[positions, variants],
            return_counts=True,
        )
        text_indices, term_indices = np.divmod(packed_keys, 1 << 32)
        values = self.scales[term_indices] * np.log2(
            1
            + counts
            / np.sqrt((1 + words.counts[text_indices] / TYPICAL_WORD_COUNT) / 2)
        )
        entries = pa.StructArray.from_arrays([term_indices, values], ["row", "value"])
        return [
            to_list_array(
                entries, np.searchsorted(text_indices, np.arange(len(texts) + 1))
            )
        ]

    def scores(self, texts: pa.LargeStringArray) -> list[np.ndarray]:
        return [sigmoid(self.forward(*self.inputs(texts))[0])]

    def forward(self, features: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logit and factor sums. Pairwise interactions equal (squared sum - sum of squares) / 2."""
        (term_indices, values), offsets = (
            map(np.asarray, features.values.flatten()),
            features.offsets.to_numpy(),
        )
        factors = values[:, None] * self.factors[term_indices]
        term_scores = values * self.weights[term_indices] - 0.5 * np.einsum(
            "ij,ij->i", factors, factors
        )
        factor_sums = sum_per_text(factors, offsets)
        return (
            self.bias
            + sum_per_text(term_scores, offsets)
            + 0.5 * np.einsum("ij,ij->i", factor_sums, factor_sums),
            factor_sums,
        )

    def gradients(self, features: pa.ListArray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean log loss with respect to ``bias``, ``weights`` and ``factors``."""
        logits, factor_sums = self.forward(features)
        errors = (sigmoid(logits) - labels) / len(labels)
        (term_indices, values), text_indices = (
            map(np.asarray, features.values.flatten()),
            features.value_parent_indices().to_numpy(),
        )

        def accumulate_by_term(multipliers: np.ndarray) -> np.ndarray:
            return np.bincount(
                term_indices,
                errors[text_indices] * values * multipliers,
                len(self.terms),
            )

        grad_factors = -accumulate_by_term(values)[:, None] * self.factors
        for gradient, factor_sum in zip(grad_factors.T, factor_sums.T, strict=True):
            gradient += accumulate_by_term(factor_sum[text_indices])
        return [errors.sum(keepdims=True), accumulate_by_term(1), grad_factors]


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
    factors: int = FACTORS,
    key: str = "doc_id",
    text: str = "text",
) -> FactorizationMachine:
    """Fit the model on at most ``max_rows`` labelled texts, selected by ``sample_labelled_texts``.

    Spark counts the sample's terms and selects the ``max_terms`` most informative; only the features for those terms
    are collected to the driver. The result does not depend on row order or partitioning. Without labels every text
    scores 0.5, and with a single class every text scores close to that label.
    """
    sample_df, totals = materialize_measured(
        sample_labelled_texts(documents, labels, label, max_rows, key, text),
        {"rows": "count(*)", "positive": "coalesce(sum(label), 0)"},
    )
    vocabulary = (
        _select_informative_terms(sample_df, totals["rows"], totals["positive"])
        .limit(max_terms)
        .toArrow()
    )
    scales = np.interp(
        vocabulary["deviations"].to_numpy(),
        [CHANCE_DEVIATIONS, SURE_DEVIATIONS],
        [0, 1],
    )
    rng = np.random.default_rng(0)
    parameters = [
        np.zeros(1),
        np.zeros(len(scales)),
        rng.normal(0, 0.01, (len(scales), factors)),
    ]
    model = FactorizationMachine(
        pd.Index(vocabulary["term"].to_numpy()), scales, *parameters
    )

    features_df = with_text_columns(
        sample_df, model.inputs, "inputs array<struct<row: int, value: float>>"
    )
    examples = (
        features_df.select("inputs", "label", xxhash64("text").alias("place"))
        .toArrow()
        .sort_by("place")
    )
    features = examples["inputs"].combine_chunks()
    targets = examples["label"].to_numpy()
    optimizer = Adam(parameters, RATE, STEPS)
    for batch in minibatches(len(targets), BATCH_ROWS, STEPS, rng):
        grad_bias, grad_weights, grad_factors = model.gradients(
            features.take(batch), targets[batch]
        )
        grad_weights = grad_weights + WEIGHT_PRIOR / len(targets) * model.weights
        optimizer.step(
            [
                grad_bias,
                grad_weights,
                grad_factors + FACTOR_PRIOR / len(targets) * model.factors,
            ]
        )
    return model


def with_toxicity(
    documents: DataFrame, model: FactorizationMachine, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic. Null or empty texts are scored by the bias alone."""
    return with_text_columns(documents, model.scores, "score double", text)


def _select_informative_terms(
    sample_df: DataFrame, row_count: int, positive_count: float
) -> DataFrame:
    """Select terms associated with the label by a likelihood-ratio test, by descending z-score (``deviations``)."""
    terms_df = with_text_columns(
        sample_df, _term_lists, "terms array<bigint>"
    ).selectExpr("explode(terms) AS term", "label")
    counts_df = terms_df.groupBy("term").agg(
        F.count("*").alias("rows"), F.sum("label").alias("positive")
    )

    def log_likelihood(successes: str, total: str) -> str:
        summands = (
            f"if({count} > 0, ({count}) * ln(({count}) / ({total})), 0)"
            for count in (successes, f"{total} - ({successes})")
        )
        return f"if({total} > 0, {' + '.join(summands)}, 0)"

    alt_log_likelihood_sql = f"{log_likelihood('positive', 'rows')} + {log_likelihood(f'{positive_count}D - positive', f'{row_count} - rows')}"
    z_score_sql = f"sqrt(2 * greatest({alt_log_likelihood_sql} - {log_likelihood(f'{positive_count}D', str(row_count))}, 0))"
    scored_df = counts_df.where("rows > 1").selectExpr(
        "term", f"{z_score_sql} AS deviations"
    )
    return scored_df.where(col("deviations") > CHANCE_DEVIATIONS).orderBy(
        desc("deviations"), "term"
    )


def _hash_terms(texts: pa.LargeStringArray) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized texts and 32-bit hashes of each distinct word and its stems (-1 if a word is too short)."""
    words = split_terms(texts)
    variants = [(hash_words(words.distinct) >> 32).astype(np.int64)]
    lengths = pc.utf8_length(words.distinct).to_numpy()
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            words.distinct, 0, stem_length
        ).dictionary_encode()
        hashes = (hash_words(stems.dictionary, seed=1) >> 32).astype(np.int64)
        variants.append(np.where(lengths > stem_length, hashes[stems.indices], -1))
    return words, np.stack(variants, axis=1)


def _term_lists(texts: pa.LargeStringArray) -> list[pa.ListArray]:
    words, term_hashes = _hash_terms(texts)
    positions, variants = np.nonzero((term_hashes >= 0)[words.codes])
    return [
        to_list_array(
            *distinct_per_text(
                words.owners[positions],
                term_hashes[words.codes[positions], variants],
                len(texts),
            )
        )
    ]
