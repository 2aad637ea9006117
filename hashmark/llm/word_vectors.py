"""Word vectors learned by random indexing (Kanerva et al., 2000) and pooled into one vector per text.

Every word has a fixed sparse *index vector* of random signs. Its *context vector* is the sum of the index vectors
of all its neighbours in the corpus, so words that occur in similar contexts get similar vectors. Words are hashed
into a fixed number of slots, which bounds the table size regardless of the vocabulary size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hashmark.llm.tasks import (
    to_list_array,
    prepare_executors,
    iter_text_slices,
    sanitize_text,
)
from hashmark.llm.words import TokenizedTexts, hash_words, split_tokens

SLOTS = 1 << 15
DIMENSIONS = 64
NONZEROS = 4
# Context window size, in words on each side.
WINDOW = 2
# Means are smoothed with this many extra zero vectors per text, because short texts give noisy estimates.
PRIOR_WORDS = 10
POOLING_WORDS = 1 << 13


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one unit vector per hash slot."""

    table: np.ndarray

    @property
    def features(self) -> int:
        return self.table.shape[1] + 1 + WINDOW

    def pooled(self, texts: pa.LargeStringArray) -> np.ndarray:
        """Return each text's mean word vector, its norm, and the mean cosine similarity of neighbours per distance.

        The norm measures topical focus and the cosines measure repetition. A text with no words gets all zeros.
        """
        words = split_tokens(texts)
        slot_ids = _hash_to_slots(words, len(self.table))
        sums = np.zeros((len(texts), self.table.shape[1]))
        cosines = np.zeros((len(texts), WINDOW))
        for text_index, (text_start, text_end) in enumerate(
            pairwise(words.bounds.tolist())
        ):
            for start in range(text_start, text_end, POOLING_WORDS):
                vectors = self.table.take(
                    slot_ids[start : min(start + POOLING_WORDS + WINDOW, text_end)],
                    axis=0,
                )
                sums[text_index] += vectors[:POOLING_WORDS].sum(axis=0)
                for distance in range(1, WINDOW + 1):
                    shifted = vectors[distance : distance + POOLING_WORDS]
                    cosines[text_index, distance - 1] += np.vdot(
                        vectors[: len(shifted)], shifted
                    )
        pooled = np.column_stack([sums, np.linalg.norm(sums, axis=1), cosines])
        return pooled / (words.counts[:, None] + PRIOR_WORDS)


def fit_word_vectors(
    documents: DataFrame,
    num_slots: int = SLOTS,
    dimensions: int = DIMENSIONS,
    text: str = "text",
) -> WordVectors:
    """Fit word vectors on the full corpus. Tokens are case-sensitive, and each run of punctuation is a token."""
    contexts = compute_context_sums(documents, num_slots, dimensions, text).astype(
        np.float32
    )
    # Project out the common component: frequent words co-occur with everything, so it is the least discriminative.
    common_direction = _l2_normalize(contexts.sum(axis=0))
    contexts -= np.outer(contexts @ common_direction, common_direction)
    # Add each word's own index vector once, so that out-of-vocabulary words also get a vector.
    indices, signs = build_index_vectors(num_slots, dimensions)
    np.add.at(contexts, (np.arange(num_slots), indices), signs)
    return WordVectors(_l2_normalize(contexts))


def compute_context_sums(
    documents: DataFrame, num_slots: int, dimensions: int, text: str = "text"
) -> np.ndarray:
    """Compute the context vector of each slot.

    Each task pre-aggregates into a local table that Spark then sums by slot, so frequent words cause no skew.
    The sums are integers and do not depend on partitioning. Only the final table is collected to the driver.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        indices, signs = build_index_vectors(num_slots, dimensions)
        sums = np.zeros((num_slots, dimensions), np.int64)
        for texts in (
            text_slice for batch in batches for text_slice in iter_text_slices(batch[0])
        ):
            _add_contexts(sums, split_tokens(texts), indices, signs)
        used_slots = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {
                "slot": used_slots,
                "sums": to_list_array(
                    sums[used_slots].ravel(),
                    dimensions * np.arange(len(used_slots) + 1),
                ),
            }
        )

    prepare_executors(documents.sparkSession)
    partial_sums = documents.select(sanitize_text(text).alias("text")).mapInArrow(
        aggregate_partition, "slot bigint, sums array<bigint>"
    )
    sum_expr = expr(
        f"array({', '.join(f'sum(sums[{dimension}])' for dimension in range(dimensions))})"
    )
    totals = partial_sums.groupBy("slot").agg(sum_expr.alias("sums")).toArrow()
    contexts = np.zeros((num_slots, dimensions), np.int64)
    contexts[totals["slot"].to_numpy()] = (
        totals["sums"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    )
    return contexts


def build_index_vectors(
    num_slots: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and signs of the nonzero entries, with one row per entry and one column per slot."""
    rng = np.random.default_rng(0)
    return rng.integers(dimensions, size=(NONZEROS, num_slots)), rng.choice(
        [-1, 1], size=(NONZEROS, num_slots)
    )


def _add_contexts(
    sums: np.ndarray, words: TokenizedTexts, indices: np.ndarray, signs: np.ndarray
) -> None:
    slot_ids = _hash_to_slots(words, len(sums))
    flat_sums = sums.reshape(-1)
    row_offsets = slot_ids * sums.shape[1]
    for index, sign in zip(
        indices.take(slot_ids, axis=1), signs.take(slot_ids, axis=1), strict=True
    ):
        for distance in range(1, WINDOW + 1):
            same_text = words.owners[distance:] == words.owners[:-distance]
            np.add.at(
                flat_sums,
                row_offsets[distance:] + index[:-distance],
                sign[:-distance] * same_text,
            )
            np.add.at(
                flat_sums,
                row_offsets[:-distance] + index[distance:],
                sign[distance:] * same_text,
            )


def _hash_to_slots(words: TokenizedTexts, num_slots: int) -> np.ndarray:
    return (hash_words(words.distinct) % num_slots).astype(np.int64)[words.codes]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)
