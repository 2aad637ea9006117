"""Quality filters for repetition within a document, measured with a word-level suffix array.

Suffixes that share a prefix are adjacent in the suffix array, where they form an interval of the
longest-common-prefix (LCP) array. The deepest interval containing a suffix is the longest repeat that starts there.
Repeats that also cannot be extended to the left are maximal, and the union of their spans is the repeated part of
the text. Each document is evaluated independently, so no shuffle is needed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hashmark.llm.tasks import to_list_array, text_udf, sanitize_text, with_text_columns
from hashmark.llm.words import TokenizedTexts, raw_bytes, split_words

SYMBOL_PATTERN = "[#*$%&|<>]"
METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, covered_fraction double, longest_repeat bigint,
    repeated_spans array<struct<start: bigint, end: bigint>>
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a document must meet. All thresholds are inclusive."""

    min_words: int = 10
    # Base rule: the n-gram size, and the maximum percentage of words covered by n-grams that occur more than once.
    window_words: int = 5
    max_window_percent: int = 20
    # Minimum length, in words, for a maximal repeat to count towards coverage.
    min_repeat_words: int = 4
    # Maximum fraction of word characters covered by repeats, and maximum length of a single repeat in words.
    max_covered_fraction: float = 0.2
    max_repeat_words: int = 200

    def measure(self, texts: pa.LargeStringArray) -> list:
        """Compute the ``METRICS_SCHEMA`` columns for a batch of texts."""
        words = split_words(texts)
        word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
        symbol_counts = pc.count_substring_regex(
            words.distinct, SYMBOL_PATTERN
        ).to_numpy()[words.codes]
        starts, lengths = find_maximal_repeats(words)

        def build_coverage_mask(min_length: int) -> np.ndarray:
            repeat_ends = np.zeros(len(word_lengths), np.int64)
            repeat_ends[starts] = np.where(lengths >= min_length, starts + lengths, 0)
            return np.maximum.accumulate(repeat_ends) > np.arange(len(word_lengths))

        covered = build_coverage_mask(self.min_repeat_words)
        n_repeat_words = words.per_text(build_coverage_mask(self.window_words))
        word_chars = words.per_text(word_lengths)
        longest_repeat = np.zeros(len(texts), np.int64)
        np.maximum.at(longest_repeat, words.owners[starts], lengths)
        covered_fraction = words.per_text(word_lengths * covered) / np.maximum(
            word_chars, 1
        )

        base_failed = (words.counts < self.min_words) | (
            100 * n_repeat_words > self.max_window_percent * words.counts
        )
        passed = (
            ~base_failed
            & (covered_fraction <= self.max_covered_fraction)
            & (longest_repeat <= self.max_repeat_words)
        )
        n_dup_lines = [
            _count_duplicate_lines(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        counts = [
            words.counts,
            word_chars,
            words.per_text(symbol_counts),
            n_dup_lines,
            n_repeat_words,
        ]
        return [
            *counts,
            base_failed,
            passed,
            covered_fraction,
            longest_repeat,
            _build_covered_spans(texts, words, word_lengths, covered),
        ]


def with_repetition_metrics(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text"
) -> DataFrame:
    """Add repetition metrics and pass/fail flags for ``rules`` to each document.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters matching
    ``SYMBOL_PATTERN``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words in repeated n-grams. ``base_failed`` flags documents with too few words or too many in repeated n-grams.
    ``longest_repeat`` is measured in words, and ``repeated_spans`` holds the merged spans of the maximal repeats as
    end-exclusive code point offsets. ``kept`` is true when every threshold is met.

    Coverage counts every occurrence of a repeat, including the first, and occurrences may overlap. All metrics are
    zero for a null or empty text, so it fails the minimum word count.
    """
    return with_text_columns(documents, rules.measure, METRICS_SCHEMA, text)


def drop_repetitive(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text"
) -> DataFrame:
    """Return the rows that ``with_repetition_metrics`` marks as ``kept``, with their columns unchanged."""
    return documents.filter(
        text_udf(documents.sparkSession, rules.measure, METRICS_SCHEMA)(
            sanitize_text(text)
        )["kept"]
    )


def find_maximal_repeats(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and length of each repeat occurrence not contained in a longer repeat."""
    # Give each text a disjoint alphabet and a unique sentinel, so repeats never span or match across texts.
    positions = np.arange(len(words.codes)) + words.owners
    symbols = -1 - np.arange(len(words.codes) + len(words.counts))
    symbols[positions] = words.owners * len(words.distinct) + words.codes

    suffixes, lcp = build_suffix_array(symbols)
    max_lcp = np.empty_like(suffixes)
    max_lcp[suffixes] = np.maximum(np.append(0, lcp), np.append(lcp, 0))
    lengths = max_lcp[positions]
    starts = np.flatnonzero((lengths > 0) & (max_lcp[positions - 1] <= lengths))
    return starts, lengths[starts]


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each suffix with the next. The last symbol must be unique.

    Uses prefix doubling and re-sorts only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    size = len(symbols)
    ranks = np.zeros(size, np.int64)
    tied = np.arange(size)
    keys = symbols
    ranks_by_level = (
        []
    )  # Two suffixes have the same rank at level k if they share their first 2 ** k symbols.
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_start = _is_run_start(keys[order])
        ranks[tied] += _run_start_indices(is_start) - _run_start_indices(
            _is_run_start(ranks[tied])
        )
        tied = tied[~(is_start & np.append(is_start[1:], True))]
        keys = ranks[tied] * size + ranks[tied + (1 << len(ranks_by_level))]
        ranks_by_level.append(ranks.astype(np.int32))

    suffixes = np.empty(size, np.int64)
    suffixes[ranks] = np.arange(size)
    left = suffixes[:-1].copy()
    right = suffixes[1:].copy()
    for level in reversed(range(len(ranks_by_level) - 1)):
        matching = np.flatnonzero(
            ranks_by_level[level][left] == ranks_by_level[level][right]
        )
        left[matching] += 1 << level
        right[matching] += 1 << level
    return suffixes, left - suffixes[:-1]


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def _run_start_indices(is_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_start)) * is_start)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _build_covered_spans(
    texts: pa.LargeStringArray,
    words: TokenizedTexts,
    word_lengths: np.ndarray,
    covered: np.ndarray,
) -> pa.ListArray:
    """Merge consecutive covered words in each text into spans of code point offsets."""
    text_bytes, text_offsets = raw_bytes(texts)
    continuation_offsets = np.flatnonzero(text_bytes & 0xC0 == 0x80)

    def get_char_offsets(word_indices: np.ndarray) -> np.ndarray:
        word_starts = words.byte_starts[word_indices]
        text_starts = text_offsets[words.owners[word_indices]]
        return (
            word_starts
            - text_starts
            - np.searchsorted(continuation_offsets, word_starts)
            + np.searchsorted(continuation_offsets, text_starts)
        )

    continues_span = np.zeros(len(covered) + 1, bool)
    continues_span[1:-1] = covered[1:] & covered[:-1]
    continues_span[words.bounds] = False
    first = np.flatnonzero(covered & ~continues_span[:-1])
    last = np.flatnonzero(covered & ~continues_span[1:])
    spans = pa.StructArray.from_arrays(
        [get_char_offsets(first), get_char_offsets(last) + word_lengths[last]],
        ["start", "end"],
    )
    return to_list_array(spans, np.searchsorted(first, words.bounds))
