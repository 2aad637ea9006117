"""Shared training utilities: bounded sampling, the holdout split, and an optimizer for small numpy models."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    xxhash64,
)

from hashmark.functions.expressions import quoted
from hashmark.llm.tasks import sanitize_text

HASH_RANGE = 1 << 62


def is_held_out(key: str = "doc_id") -> Column:
    """Return whether a row is in the holdout set, a third of all keys. Null keys are never held out."""
    return coalesce(crc32(col(quoted(key)).cast("string")) % 3 == 1, lit(False))


def bounded_sample(df: DataFrame, size: int, keys: Sequence[str]) -> DataFrame:
    """Sample up to ``size`` rows with distinct ``keys``. Selection is hash-based, so it is stable across clusters.

    A pre-filter keeps about twice ``size`` rows, so the final sort stays small regardless of the number of tasks.
    """
    key_hash = pmod(xxhash64(*map(quoted, keys)), lit(HASH_RANGE))
    fraction = min(1.0, (2 * size + 100) / max(1, df.count()))
    return (
        df.filter(key_hash < int(fraction * HASH_RANGE))
        .dropDuplicates(list(keys))
        .orderBy(key_hash)
        .limit(size)
    )


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    size: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample up to ``size`` distinct texts, as ``text`` and ``label``, from documents labelled 0 or 1 in ``labels``.

    Null keys and null labels are dropped. Conflicting labels for a key or text are averaged, and a key with
    several texts uses the lexicographically smallest. Only the sampled keys are broadcast, so the corpus is scanned
    but not shuffled.
    """
    valid_labels = labels.select(
        col(quoted(key)).alias("key"), col(quoted(label)).cast("double").alias("label")
    ).dropna()
    sampled_labels = valid_labels.join(
        broadcast(bounded_sample(valid_labels.select("key"), size, ["key"])), "key"
    )
    mean_labels = sampled_labels.groupBy("key").agg(avg("label").alias("label"))
    texts = documents.select(
        col(quoted(key)).alias("key"), sanitize_text(text).alias("text")
    )
    per_key = (
        texts.join(broadcast(mean_labels), "key")
        .groupBy("key", "label")
        .agg(F.min("text").alias("text"))
    )
    return per_key.groupBy("text").agg(avg("label").alias("label"))


def minibatches(
    num_rows: int, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield ``steps`` batches of row indices, reshuffling the rows for each epoch."""
    pending = np.empty(0, np.int64)
    for _ in range(steps if num_rows else 0):
        if len(pending) < batch_size:
            pending = np.append(pending, rng.permutation(num_rows))
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        yield batch


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015). ``rate`` decays to zero over the last half of ``steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], rate: float, steps: int
    ) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        rate = self._rate * min(1.0, 2 * (1 - self._taken / self._steps))
        self._taken += 1
        rate *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)
