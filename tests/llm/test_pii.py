"""PII detection and redaction tests. All addresses and numbers are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hashmark.llm.pii import redact_pii, with_pii_spans
from hashmark.llm.pii_patterns import pattern_spans
from hashmark.llm.tagger import CORE
from tests.llm.corpus import (
    to_arrow_array,
    create_documents_df,
    collect_sorted,
    junk,
    prose,
)

FRAGMENTS = [
    "a",
    "@",
    ".",
    "-",
    "+",
    " ",
    "(",
    "é",
    "0",
    "1",
    "255",
    "256",
    "1.1",
    "b.c",
    "4111 1111",
    "11111111",
]
OBFUSCATED_PII = [
    ("email", "jane [at] mailbox [dot] org"),
    ("email", "kim(at)example.com"),
    ("ip", "10[.]2[.]33[.]4"),
    ("card", "3782 822463 10005"),
    ("phone", "(415) 555-0134"),
    ("phone", "415-555-0134"),
    ("ssn", "000-12-3456"),
]


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(digits):
    return (
        sum(digits[::-2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def detect_spans(model, texts):
    return model.spans(to_arrow_array(texts))[1]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    matches = [
        (kind, match)
        for kind, (pattern, _) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
    ]
    assert pattern_spans(text) == [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_RULES[kind][1](match[0])
    ]


def test_long_character_runs_do_not_cause_catastrophic_backtracking():
    assert (
        pattern_spans(
            f"{'a' * 300_000} @ {'1' * 300_000} +1{' ' * 300_000}x 1.1.1.{'9' * 9000}"
        )
        == []
    )


@pytest.mark.parametrize(("kind", "value"), OBFUSCATED_PII)
def test_tagger_detects_pii_missed_by_patterns_across_window_boundaries(
    pii_model, kind, value
):
    starts = range(CORE - 40, CORE + 10)
    texts = [
        f"{prose(1000 + start)[: start - 1]} {value} {prose(start, 20)}"
        for start in starts
    ]
    exact_matches = [
        spans == [(kind, start, start + len(value))]
        for start, spans in zip(starts, detect_spans(pii_model, texts))
    ]
    assert not pattern_spans(texts[0]) and sum(exact_matches) >= 0.95 * len(
        exact_matches
    )


def test_no_false_positives_on_clean_text(pii_model):
    non_pii_text = "On 2024-05-06 at 10:30 we paid $1,234,567 for version 2.10.3, order 1234567890123456, see @home."
    assert not any(
        detect_spans(
            pii_model,
            [non_pii_text, *map(prose, range(1000, 1200)), *map(junk, range(30))],
        )
    )


def test_pattern_spans_are_always_preserved(spark, pii_model):
    text = "🙂 (415) 555-0134 or kim@example.com from 10.0.0.1"
    (row,) = with_pii_spans(create_documents_df(spark, [text]), pii_model).collect()
    assert list(map(tuple, row.pattern_spans)) == [("email", 20, 35), ("ip", 41, 49)]
    assert list(map(tuple, row.spans)) == [
        ("email", 20, 35),
        ("ip", 41, 49),
        ("phone", 2, 16),
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, pii_model):
    texts = [
        None,
        "",
        "é nothing here",
        "é kim@10.0.0.1 paid with 4111-1111-1111-1111, call (415) 555-0134",
    ]
    redacted = [
        row.text
        for row in collect_sorted(
            redact_pii(create_documents_df(spark, texts), pii_model)
        )
    ]
    assert redacted == [*texts[:3], "é [EMAIL] paid with [CARD], call [PHONE]"]
