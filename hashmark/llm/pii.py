"""Detect and redact PII: email and IP addresses, and card, phone and social security numbers.

Regex patterns match the standard formats. A character-level BiLSTM-CRF also tags the full text and adds what they
miss: obfuscated addresses, national phone formats, shorter card numbers and adjacent values.
Each document is processed independently, so no shuffle is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce

from hashmark.functions.expressions import quoted
from hashmark.llm.pii_augmentation import Passage, augment_passages
from hashmark.llm.pii_patterns import KINDS, Span, is_plausible, pattern_spans
from hashmark.llm.tagger import (
    OUTSIDE_TAG,
    PADDING,
    STEPS,
    Tagger,
    fit_tagger,
    encode_symbols,
)
from hashmark.llm.tasks import text_udf, sanitize_text, with_text_columns
from hashmark.llm.training import bounded_sample

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
TAGS = {kind: tag for tag, kind in enumerate(KINDS, start=OUTSIDE_TAG + 1)}
MAX_TRAINING_DOCUMENTS = 2_000
PASSAGES_PER_DOCUMENT = 4
PASSAGE_CHARS = 72
MAX_INDENT = 8
TRAINING_PASSAGES = 16_000


@dataclass(frozen=True)
class PiiModel:
    tagger: Tagger

    def spans(self, texts: pa.LargeStringArray) -> list[list[list[Span]]]:
        """Return two columns: each text's regex spans, and its combined regex and tagger spans."""
        strings = texts.to_pylist()
        regex_spans = [pattern_spans(text) for text in strings]
        tagged_texts = zip(strings, self.tagger.tag(strings), regex_spans, strict=True)
        return [
            regex_spans,
            [
                sorted(
                    [*spans, *_extract_new_spans(text, tags, spans)], key=_span_sort_key
                )
                for text, tags, spans in tagged_texts
            ],
        ]

    def redacted(self, texts: pa.LargeStringArray) -> list[list[str | None]]:
        """Return each text with its PII redacted, or None if no PII is detected."""
        texts_with_spans = zip(texts, self.spans(texts)[1], strict=True)
        return [
            [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ]
        ]


def with_pattern_spans(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans`` from regex matches only. These serve as labels when a corpus has no manual annotations."""
    return with_text_columns(documents, _pattern_columns, f"spans {SPANS_SCHEMA}", text)


def fit_pii_model(
    labelled_df: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    steps: int = STEPS,
    text: str = "text",
) -> PiiModel:
    """Train on at most ``max_documents`` texts from ``labelled_df``, whose ``spans`` column holds the PII labels.

    Only a few short passages per text, around its first spans and at regular intervals, are collected to the
    driver. Null spans and unknown kinds are skipped. If the input is empty, training uses only synthetic examples.
    """
    valid_spans = F.filter(
        coalesce("spans", array()),
        lambda span: span.kind.isin(*KINDS) & (span.start < span.end),
    )
    texts_df = labelled_df.select(
        sanitize_text(text).alias("text"), valid_spans.alias("spans")
    )
    sample_df = bounded_sample(texts_df, max_documents, ["text"])
    context_starts = f"transform(slice(spans, 1, {PASSAGES_PER_DOCUMENT}), s -> greatest(0, s.start - {PASSAGE_CHARS // 4}))"
    strided_starts = f"sequence(0, length(text), length(text) DIV {PASSAGES_PER_DOCUMENT} + {PASSAGE_CHARS // 2})"
    overlapping_spans = (
        f"filter(spans, s -> s.end > at AND s.start < at + {PASSAGE_CHARS})"
    )
    passages_df = sample_df.selectExpr(
        "*", f"explode(concat({context_starts}, {strided_starts})) AS at"
    ).selectExpr(
        f"substring(text, at + 1, {PASSAGE_CHARS})",
        f"transform({overlapping_spans}, s -> struct(s.kind, s.start - at, s.end - at))",
    )
    passages = sorted(
        (passage, [Span(*span) for span in spans])
        for passage, spans in passages_df.collect()
    )
    return PiiModel(
        fit_tagger(
            *_encode_passages(list(augment_passages(passages, TRAINING_PASSAGES))),
            len(TAGS) + 1,
            steps,
        )
    )


def with_pii_spans(
    documents: DataFrame, model: PiiModel, text: str = "text"
) -> DataFrame:
    """Add ``pattern_spans`` and ``spans``, arrays of (kind, start, end) ordered by ``KINDS`` and then by start.

    Offsets are in code points and end-exclusive. ``spans`` contains all of ``pattern_spans``, plus each tagger
    span that overlaps none of them and is plausible for its kind. A null or empty text has no spans.
    """
    return with_text_columns(
        documents,
        model.spans,
        f"pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}",
        text,
    )


def redact_pii(documents: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """Replace each ``with_pii_spans`` span with a placeholder such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged and use the kind of the first span. A null text stays null.
    """
    redacted_text = text_udf(documents.sparkSession, model.redacted, "text string")(
        sanitize_text(text)
    )["text"]
    return documents.withColumn(text, coalesce(redacted_text, quoted(text)))


def _encode_passages(passages: list[Passage]) -> tuple[np.ndarray, np.ndarray]:
    """Encode passages as symbol and tag arrays with one row per passage.

    So that the model also learns text boundaries, every third passage is left-padded and every tenth is
    truncated right after its last span.
    """
    symbols = np.full((len(passages), PASSAGE_CHARS), PADDING, np.uint8)
    tags = np.full(symbols.shape, OUTSIDE_TAG, np.uint8)
    for row, (passage, spans) in enumerate(passages):
        left_pad = row % MAX_INDENT if row % 3 == 0 else 0
        truncated = (
            passage[: max(span.end for span in spans)]
            if spans and row % 10 == 0
            else passage
        )
        truncated = truncated[: PASSAGE_CHARS - left_pad]
        symbols[row, left_pad : left_pad + len(truncated)] = encode_symbols(truncated)
        for kind, start, end in spans:
            tags[
                row, left_pad + max(start, 0) : left_pad + min(end, len(truncated))
            ] = TAGS[kind]
    return symbols, tags


def _extract_new_spans(
    text: str, tags: np.ndarray, regex_spans: list[Span]
) -> Iterator[Span]:
    """Yield plausible spans for runs of the same tag outside ``regex_spans``, aligned to word boundaries."""
    if not tags.any():
        return
    covered = np.zeros(len(text), bool)
    for span in regex_spans:
        covered[span.start : span.end] = True
    tags = np.where(covered, OUTSIDE_TAG, tags)
    for run_start, run_end in pairwise(
        np.flatnonzero(np.diff(tags, prepend=OUTSIDE_TAG, append=OUTSIDE_TAG)).tolist()
    ):
        if tags[run_start] == OUTSIDE_TAG or covered[run_start]:
            continue
        start, end = _align_to_word_boundaries(text, run_start, run_end)
        kind = KINDS[tags[run_start] - 1]
        if not covered[start:end].any() and is_plausible(kind, text[start:end]):
            yield Span(kind, start, end)
        covered[start:end] = True


def _align_to_word_boundaries(text: str, start: int, end: int) -> tuple[int, int]:
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while start < end and not text[end - 1].isalnum():
        end -= 1
    while 0 < start < end and text[start - 1 : start + 1].isalnum():
        start -= 1
    while start < end < len(text) and text[end].isalnum():
        end += 1
    return start, end


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _span_sort_key(span: Span) -> tuple[int, int]:
    return TAGS[span.kind], span.start


def _pattern_columns(texts: pa.LargeStringArray) -> list[list[list[Span]]]:
    return [[pattern_spans(text) for text in texts.to_pylist()]]
