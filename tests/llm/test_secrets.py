"""All keys, tokens and passwords in this module are synthetic test data."""

import random
import re
import string

import pytest

from hashmark.llm.secrets import (
    MODEL_KIND,
    PATTERN_KINDS,
    fit_randomness_model,
    generate_training_samples,
    with_secrets,
)
from hashmark.runtime import literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, collect_sorted, prose
from tests.support.compare import collect_values

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    "token",
    "API_KEY",
    "ſecret",
    "=",
    ": ",
    '"',
    " ",
    "🙂",
    "AKIA",
    "ABCD1234",
    "0123456789abcdef",
    "x",
]


def reference_secret_spans(text):
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: (span[1], PATTERN_KINDS.index(span[0])))


def scan_secrets(spark, model, texts):
    return [
        list(map(tuple, row.secrets))
        for row in collect_sorted(
            with_secrets(create_documents_df(spark, texts), model)
        )
    ]


def test_pattern_spans_match_reference(spark, randomness_model):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=60)) for _ in range(200)),
        "é token=abcdefgh " * 5000,
    ]
    detections = [
        [span for span in spans if span[0] != MODEL_KIND]
        for spans in scan_secrets(spark, randomness_model, texts)
    ]
    assert detections == [reference_secret_spans(text or "") for text in texts]
    assert {span[0] for spans in detections for span in spans} == set(PATTERN_KINDS)


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789abcdef",
    ],
)
def test_detects_unseen_random_strings_without_known_pattern(
    spark, randomness_model, alphabet
):
    keys = ["".join(random.Random(seed).choices(alphabet, k=28)) for seed in range(100)]
    detections = scan_secrets(spark, randomness_model, [f"é {key}." for key in keys])
    assert detections.count([(MODEL_KIND, 2, 30)]) >= 95


def test_ordinary_identifiers_are_not_flagged(spark, randomness_model):
    phrases = [prose(seed, 5) for seed in range(1000, 1050)]
    texts = [
        "getUserAccountSettings MAX_CONNECTION_RETRIES internationalization usr/local/share/doc 4000123412341234",
        *(phrase.replace(" ", "_") for phrase in phrases),
        *(phrase.title().replace(" ", "") for phrase in phrases),
    ]
    assert not any(scan_secrets(spark, randomness_model, texts))


def test_random_token_inside_pattern_match_is_not_reported_twice(
    spark, randomness_model
):
    key = "q7Zk2LmX9vRt4YbN8sWc3JhD"
    assert scan_secrets(spark, randomness_model, [f"secret={key} {key}"]) == [
        [("assign", 0, 31), (MODEL_KIND, 32, 56)]
    ]


def test_markov_chains_learn_from_labelled_samples(spark):
    samples = [
        ("abababab", True),
        ("aaaabbbb", False),
        (None, True),
        ("ab", None),
        ("", False),
    ]
    model = fit_randomness_model(
        literal_table(spark, samples, "sample string, is_random boolean")
    )
    tokens_df = create_documents_df(spark, ["abab", "aabb", ""])
    alternating_score, paired_score, empty_score = (
        row.score
        for row in collect_sorted(
            tokens_df.withColumn("score", model.score(tokens_df.text))
        )
    )
    assert alternating_score > empty_score == 0 > paired_score


def test_training_samples_span_multiple_partitions(plain_corpus):
    assert (
        len(
            set(
                collect_values(
                    generate_training_samples(plain_corpus, max_documents=50),
                    "spark_partition_id()",
                )
            )
        )
        > 1
    )


def test_scan_plan_has_no_python_udf_or_shuffle(spark, randomness_model):
    scanned_df = with_secrets(
        spark.range(3).selectExpr("string(id) AS text"), randomness_model
    )
    assert not re.search(
        "Python|Arrow|Exchange",
        scanned_df._jdf.queryExecution().executedPlan().toString(),
    )
