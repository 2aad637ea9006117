"""Vectorized tokenization of text batches that avoids creating a Python object per word."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.llm.tasks import (
    SLICE_BYTES,
    prepare_executors,
    iter_text_slices,
    sanitize_text,
)

# Byte classes. A word is a run of bytes of the same class, other than GAP (separators).
GAP, LETTER, MARK = range(3)
# Unicode ranges for Latin-1, general and CJK punctuation.
WIDE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words, in order. Text i has the words ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.LargeStringArray
    codes: np.ndarray
    bounds: np.ndarray
    byte_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values within each text."""
        return sum_per_text(values.astype(np.int64), self.bounds)


def split_words(texts: pa.LargeStringArray) -> TokenizedTexts:
    """Split on ASCII whitespace, preserving case and punctuation."""
    return _tokenize(texts, LETTER)


def split_before_punctuation(texts: pa.LargeStringArray) -> TokenizedTexts:
    """Like ``split_words``, but ASCII punctuation that follows an ASCII letter or digit starts a new word."""
    content, _ = raw_bytes(texts)
    before_punctuation = np.flatnonzero(_classify_bytes(content, MARK)[1:] == MARK)
    return _tokenize(
        texts,
        LETTER,
        1
        + before_punctuation[
            np.strings.isalnum(content[before_punctuation].view("S1"))
        ],
    )


def split_tokens(texts: pa.LargeStringArray) -> TokenizedTexts:
    """Like ``split_words``, but each run of ASCII punctuation is a separate word."""
    return _tokenize(texts, MARK)


def split_terms(texts: pa.LargeStringArray) -> TokenizedTexts:
    """Lowercase the texts and split on whitespace and punctuation."""
    return _tokenize(
        pc.replace_substring_regex(pc.utf8_lower(texts), WIDE_PUNCTUATION, " "), GAP
    )


def hash_words(words: pa.Array, seed: int = 0) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(word, seed) for word in encoded),
        np.uint64,
        len(words),
    )


def distinct_per_text(
    text_indices: np.ndarray, values: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 32-bit ``values`` in ascending order, and the offsets that delimit the texts."""
    pairs = np.sort(text_indices << 32 | values)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs & 0xFFFFFFFF, np.searchsorted(pairs, np.arange(texts + 1) << 32)


def sum_per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` between consecutive ``bounds``. A text with no rows gets zeros."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty])
    return sums


def raw_bytes(
    values: pa.LargeStringArray | pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's data buffer, and the offsets that delimit its values."""
    _, offsets, content = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def word_counts(
    documents: DataFrame, split=split_terms, text: str = "text"
) -> DataFrame:
    """Compute ``n_documents`` and ``n_occurrences`` for each distinct ``word`` in the corpus, identified by its hash.

    Tasks pre-aggregate before the shuffle, so even the most frequent word shuffles only one row per task.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            text_slice
            for batch in batches
            for text_slice in iter_text_slices(batch[0], 4 * SLICE_BYTES)
        ):
            words = split(texts)
            distinct_codes, _ = distinct_per_text(words.owners, words.codes, len(texts))
            columns = [
                hash_words(words.distinct).view(np.int64),
                np.bincount(distinct_codes),
                np.bincount(words.codes),
            ]
            yield pa.record_batch(columns, ["word", "n_documents", "n_occurrences"])

    prepare_executors(documents.sparkSession)
    texts = documents.select(sanitize_text(text).alias("text"))
    partial_counts = texts.mapInArrow(
        count_partition, "word bigint, n_documents bigint, n_occurrences bigint"
    )
    return partial_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("n_documents", "n_occurrences"))
    )


def _classify_bytes(content: np.ndarray, punctuation_class: int) -> np.ndarray:
    class_by_byte = dict.fromkeys(string.whitespace.encode(), GAP) | dict.fromkeys(
        string.punctuation.encode(), punctuation_class
    )
    return np.frombuffer(
        content.tobytes().translate(
            bytes(class_by_byte.get(byte, LETTER) for byte in range(256))
        ),
        np.uint8,
    )


def _tokenize(
    texts: pa.LargeStringArray,
    punctuation_class: int,
    extra_splits: np.ndarray | int = 0,
) -> TokenizedTexts:
    content, text_bounds = raw_bytes(texts)
    classes = _classify_bytes(content, punctuation_class)
    is_boundary = np.ones(len(content) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[text_bounds] = is_boundary[extra_splits] = True
    run_bounds = np.flatnonzero(is_boundary)
    runs = pa.LargeStringArray.from_buffers(
        len(run_bounds) - 1, pa.py_buffer(run_bounds), pa.py_buffer(content)
    )

    word_runs = np.flatnonzero(classes[run_bounds[:-1]] != GAP)
    encoded = runs.take(word_runs).dictionary_encode()
    starts = run_bounds[word_runs]
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_bounds),
        starts,
    )
