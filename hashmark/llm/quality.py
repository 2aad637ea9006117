"""A quality classifier: a two-layer MLP over pooled word vectors, calibrated with temperature scaling.

Word vectors are trained on the whole corpus, labelled or not. The network is trained on a bounded sample of labelled
documents, part of which is held out to fit the temperature (Guo et al., 2017). Scoring needs no shuffle.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from hashmark.llm.tasks import to_list_array, text_udf, sanitize_text, with_text_columns
from hashmark.llm.training import Adam, sample_labelled_texts, minibatches, sigmoid
from hashmark.llm.word_vectors import WordVectors, fit_word_vectors

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.5
HIDDEN_UNITS = 32
STEPS = 1_500
BATCH_ROWS = 128
RATE = 0.01
WEIGHT_DECAY = 1e-3
# Every nth labelled row is held out of training for calibration.
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class MlpClassifier:
    """A binary classifier with centred inputs, one ReLU hidden layer, and a logit divided by ``temperature``."""

    centre: np.ndarray
    spread: float
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return (
            self._layers(features)[1] @ self.output_weights + self.output_bias
        ) / self.temperature

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the mean log loss plus weight decay with respect to each layer's weights and bias."""
        inputs, hidden = self._layers(features)
        errors = (
            sigmoid(hidden @ self.output_weights + self.output_bias) - labels
        ) / len(labels)
        hidden_errors = np.outer(errors, self.output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_errors + WEIGHT_DECAY * self.hidden_weights,
            hidden_errors.sum(axis=0),
            hidden.T @ errors + WEIGHT_DECAY * self.output_weights,
            errors.sum(keepdims=True),
        ]

    def _layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.spread
        return inputs, np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: MlpClassifier

    def scores(self, texts: pa.LargeStringArray) -> list[np.ndarray]:
        return [sigmoid(self.network.logits(self.vectors.pooled(texts)))]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    key: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Train word vectors on all ``documents`` and the network on at most ``max_rows`` labelled texts.

    See ``sample_labelled_texts`` for how texts are sampled; only their pooled vectors are collected. The result does
    not depend on row order or partitioning. Without labels every text scores 0.5, and with a single class every text
    scores near that label.
    """
    vectors = fit_word_vectors(documents, text=text)
    sample_df = sample_labelled_texts(documents, labels, label, max_rows, key, text)
    pooled_df = with_text_columns(
        sample_df, partial(_pooled_vector_columns, vectors), "pooled array<double>"
    )
    examples = (
        pooled_df.select("pooled", "label", xxhash64("text").alias("place"))
        .toArrow()
        .sort_by("place")
    )
    features = (
        examples["pooled"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, vectors.features)
    )
    return QualityModel(vectors, fit_network(features, examples["label"].to_numpy()))


def fit_network(features: np.ndarray, labels: np.ndarray) -> MlpClassifier:
    """Train and calibrate the network. Rows are assumed to be in random order."""
    rng = np.random.default_rng(0)
    num_features = features.shape[1]
    hidden_weights = rng.normal(
        0, 0.3 / num_features**0.5, (num_features, HIDDEN_UNITS)
    )
    parameters = [
        hidden_weights,
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.zeros(1),
    ]
    if not len(labels):
        return MlpClassifier(np.zeros(num_features), 1.0, *parameters)

    # Use one scale for all features; otherwise the mean vector's many dimensions would dominate the two scalar features.
    network = MlpClassifier(
        features.mean(axis=0),
        float(features.var(axis=0).mean() ** 0.5) + 1e-3,
        *parameters,
    )
    calibration_mask = np.arange(1, len(labels) + 1) % CALIBRATION_STRIDE == 0
    train_indices = np.flatnonzero(~calibration_mask)
    optimizer = Adam(parameters, RATE, STEPS)
    for batch in minibatches(len(train_indices), BATCH_ROWS, STEPS, rng):
        optimizer.step(
            network.gradients(
                features[train_indices[batch]], labels[train_indices[batch]]
            )
        )
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[calibration_mask]), labels[calibration_mask]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 for empty input.

    Platt's label smoothing prevents overconfidence on a small, perfectly classified calibration set.
    """
    if not len(labels):
        return 1.0
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    targets = labels * (num_positive + 1) / (num_positive + 2) + (1 - labels) / (
        num_negative + 2
    )
    scaled_logits = logits / TEMPERATURES[:, None]
    return float(
        TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def with_quality_score(
    documents: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the full text is high quality. Null and empty texts use the zero vector."""
    return with_text_columns(documents, model.scores, "score double", text)


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Keep rows that score at least ``threshold``, leaving their columns unchanged."""
    prediction = text_udf(documents.sparkSession, model.scores, "score double")(
        sanitize_text(text)
    )
    return documents.filter(prediction["score"] >= threshold)


def _pooled_vector_columns(
    vectors: WordVectors, texts: pa.LargeStringArray
) -> list[pa.ListArray]:
    return [
        to_list_array(
            vectors.pooled(texts).ravel(), vectors.features * np.arange(len(texts) + 1)
        )
    ]
