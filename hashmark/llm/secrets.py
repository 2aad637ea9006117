"""Detect credentials in text using only built-in Spark functions.

Known formats are matched with regular expressions. Any other long token is scored by two character-level Markov
chains, one trained on random strings and one on ordinary identifiers, and is reported when it is much more likely
under the first. Each row is scanned independently, so no shuffle is needed.
"""

import math
import string
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    exists,
    explode,
    get,
    greatest,
    initcap,
    inline,
    length,
    lit,
    log2,
    lower,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from hashmark.llm.tasks import sanitize_text
from hashmark.llm.training import bounded_sample
from hashmark.runtime import shuffle_partitions

# Known formats: 8 or more characters assigned to a credential keyword, an access key ID, and a long hex string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 8
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
HEX_PATTERN = r"[0-9a-f]{32,}"
PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}={0,2}"
# Markov state 0 is the start of a token or an out-of-alphabet character; alphabet characters are numbered from 1.
CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-=")
ALPHABET = "".join(CHAR_CLASSES)
STATE_CLASSES = [
    0,
    *(class_id for class_id, chars in enumerate(CHAR_CLASSES, start=1) for _ in chars),
]
# Interpolation weight of the character-class estimate, which smooths transitions unseen in training.
CLASS_WEIGHT = 0.5

MIN_LOG_RATIO = 12.0
SAMPLE_DOCUMENTS = 2_000
SAMPLES_PER_DOCUMENT = 20


@dataclass(frozen=True)
class RandomnessModel:
    """log P(next | previous, random) - log P(next | previous, ordinary) for each state pair, in row-major order."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in nats. It is positive when the token looks random."""
        lookup_table = split(
            lit(" ".join(f"{ratio:.3f}" for ratio in self.log_ratios)), " "
        ).cast("array<double>")
        return aggregate(
            _transition_indices(token),
            lit(0.0),
            lambda acc, index: acc + get(lookup_table, index),
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both Markov chains on all rows of ``samples``, which has a string ``sample`` and a boolean ``is_random``.

    Only character bigram counts are collected to the driver. Rows containing a null are skipped. If either class has
    no samples, the chains cannot be compared and every token scores 0.
    """
    transitions_df = samples.select(
        "is_random", explode(_transition_indices(col("sample"))).alias("pair")
    ).dropna()
    counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for is_random, pair_index, count in (
        transitions_df.groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][divmod(pair_index, len(STATE_CLASSES))] = count
    if not all(counts.values()):
        return RandomnessModel((0.0,) * len(STATE_CLASSES) ** 2)
    prob_pairs = zip(
        _estimate_transition_probs(counts[True]),
        _estimate_transition_probs(counts[False]),
        strict=True,
    )
    return RandomnessModel(
        tuple(
            math.log(random_prob / ordinary_prob)
            for random_prob, ordinary_prob in prob_pairs
        )
    )


def generate_training_samples(
    documents: DataFrame, max_documents: int = SAMPLE_DOCUMENTS, text: str = "text"
) -> DataFrame:
    """Generate synthetic training samples from at most ``max_documents`` texts of an unlabelled corpus.

    Up to ``SAMPLES_PER_DOCUMENT`` evenly spaced phrases are taken from each text. Each yields one ordinary identifier
    in a common naming convention and one random string: the phrase's digest in an encoding commonly used for keys.
    """
    sampled_df = bounded_sample(
        documents.select(sanitize_text(text).alias("text")), max_documents, ["text"]
    )
    # Sampling produces a single partition; repartition so that one task does not do all of the training.
    texts_df = sampled_df.repartition(
        shuffle_partitions(documents.sparkSession), "text"
    )
    words_df = texts_df.select(
        regexp_extract_all(
            "text", lit(r"(?<![A-Za-z0-9])[A-Za-z]++(?![0-9])"), 0
        ).alias("words")
    )
    starts_sql = f"sequence(1, size(words), size(words) DIV {SAMPLES_PER_DOCUMENT} + 1)"
    phrases_sql = (
        f"explode(transform({starts_sql}, at -> slice(words, at, 3))) AS words"
    )
    phrases_df = words_df.filter("size(words) > 0").selectExpr(phrases_sql)

    phrase = array_join("words", " ")
    pascal_case = replace(initcap(phrase), lit(" "), lit(""))
    digits = crc32(phrase).cast("string")
    identifiers = [
        lower(array_join("words", "_")),
        upper(array_join("words", "_")),
        lower(array_join("words", "-")),
        array_join("words", "/"),
        lower(pascal_case),
        upper(pascal_case),
        pascal_case,
        concat(pascal_case, F.right(digits, lit(2))),
        concat_ws("_", lower(get("words", 0)), digits),
        concat_ws(
            "-", get("words", 0), F.left(digits, lit(4)), F.right(digits, lit(2))
        ),
    ]
    digest = sha2(phrase, 256)
    base64 = F.base64(unhex(digest))
    base62 = translate(base64, "+/=", "")
    random_keys = [
        digest,
        base64,
        translate(base64, "+/=", "-_"),
        base62,
        upper(base62),
        lower(base62),
    ]

    def pick_sample(variants: list[Column], is_random: bool) -> Column:
        sample = get(array(*variants), pmod(F.hash(phrase), lit(len(variants))))
        return struct(sample.alias("sample"), lit(is_random).alias("is_random"))

    return phrases_df.select(
        inline(array(pick_sample(identifiers, False), pick_sample(random_keys, True)))
    )


def with_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    text: str = "text",
) -> DataFrame:
    """Add ``secrets``, an array of ``kind``, ``start`` and ``end`` structs with end-exclusive code point offsets.

    Each of ``PATTERN_KINDS`` reports its leftmost non-overlapping matches, and an assignment's span includes the
    keyword. ``MODEL_KIND`` marks tokens that score at least ``min_log_ratio`` and are not contained in another span.
    Spans are sorted by start, with ties broken by kind in the order above. A null or empty text has no spans.
    """

    def has_min_value_length(match: Column) -> Column:
        return (
            length(regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_VALUE_LENGTH
        )

    def scan(content: Column) -> Column:
        rules = [
            (ASSIGNMENT_PATTERN, has_min_value_length),
            (ACCESS_KEY_PATTERN, lambda match: lit(True)),
            (HEX_PATTERN, lambda match: lit(True)),
            (CANDIDATE_PATTERN, lambda match: model.score(match) >= min_log_ratio),
        ]
        spans = concat(
            *(
                _find_match_spans(content, pattern, predicate, kind)
                for kind, (pattern, predicate) in enumerate(rules)
            )
        )
        return _let(sort_array(spans), _drop_enclosed_model_spans)

    def label_span(span: Column) -> Column:
        kind = get(lit([*PATTERN_KINDS, MODEL_KIND]), span["kind"])
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return documents.withColumn(
        "secrets", transform(_let(sanitize_text(text), scan), label_span)
    )


def _find_match_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column], kind: int
) -> Column:
    """Return the spans of matches that satisfy ``predicate``, using a prefix sum of all match and gap lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )

        def build_span(match: Column, end: Column) -> Column:
            fields = (
                (end - length(match)).alias("start"),
                lit(kind).alias("kind"),
                end.alias("end"),
            )
            return when(predicate(match), struct(*fields))

        spans = zip_with(
            matches,
            _prefix_scan(segment_lengths, lambda left, right: left + right),
            build_span,
        )
        return when(
            exists(matches, predicate), F.filter(spans, lambda span: span.isNotNull())
        ).otherwise(array())

    return _let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _drop_enclosed_model_spans(spans: Column) -> Column:
    def is_pattern_span(span: Column) -> Column:
        return span["kind"] < len(PATTERN_KINDS)

    pattern_ends = transform(
        spans, lambda span: when(is_pattern_span(span), span["end"]).otherwise(0)
    )
    return _let(
        _prefix_scan(pattern_ends, greatest),
        lambda max_ends: F.filter(
            spans,
            lambda span, i: is_pattern_span(span) | (span["end"] > get(max_ends, i)),
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of a numeric array by stride doubling; appending would be quadratic."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def run_scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(initial) + 1).cast("int")), initial, scan_step
        )

    return _let(values, run_scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda in ``body`` uses it repeatedly."""
    return get(transform(array(value), lambda bound: body(bound)), 0)


def _transition_indices(token: Column) -> Column:
    """Return the flattened index of the (previous state, current state) transition for each character."""
    characters = F.filter(split(token, ""), lambda character: character != "")
    return _let(
        transform(characters, lambda character: position(character, lit(ALPHABET))),
        lambda states: transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * len(STATE_CLASSES)
            + state,
        ),
    )


def _estimate_transition_probs(counts: Mapping[tuple[int, int], int]) -> list[float]:
    """Estimate state transition probabilities in row-major order, interpolated with character-class probabilities."""
    class_sizes = Counter(STATE_CLASSES)
    state_totals = Counter()
    class_totals = Counter()
    class_pair_counts = Counter()
    for (prev_state, next_state), count in counts.items():
        state_totals[prev_state] += count
        class_totals[STATE_CLASSES[prev_state]] += count
        class_pair_counts[STATE_CLASSES[prev_state], STATE_CLASSES[next_state]] += count

    def estimate_prob(prev_state: int, next_state: int) -> float:
        prev_class = STATE_CLASSES[prev_state]
        next_class = STATE_CLASSES[next_state]
        class_prob = (
            (class_pair_counts[prev_class, next_class] + 1)
            / (class_totals[prev_class] + len(class_sizes))
            / class_sizes[next_class]
        )
        state_prob = (counts.get((prev_state, next_state), 0) + class_prob) / (
            state_totals[prev_state] + 1
        )
        return CLASS_WEIGHT * class_prob + (1 - CLASS_WEIGHT) * state_prob

    states = range(len(STATE_CLASSES))
    return [
        estimate_prob(prev_state, next_state)
        for prev_state in states
        for next_state in states
    ]
