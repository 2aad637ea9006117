"""Queries that run each operator on a stored corpus with production settings, given a SparkSession and a folder.

The folder contains ``documents.parquet`` (doc_id, text, ...) and, for supervised operators, ``labels.parquet``
(doc_id, quality, toxic). Large output values are replaced with digests so that runs are cheap to compare.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from hashmark.llm import (
    bpe,
    cross_entropy,
    packing,
    pii,
    quality,
    repetition,
    secrets,
    simhash,
    toxicity,
)
from hashmark.llm.pii_patterns import PATTERN_KINDS
from hashmark.llm.training import is_held_out
from hashmark.runtime import configure

BYTE_RANKS = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
TOXIC_THRESHOLD = 0.7


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/documents.parquet")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels for training, excluding the held-out fold."""
    return spark.read.parquet(f"{folder}/labels.parquet").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label at ``TOXIC_THRESHOLD``."""
    texts_df = _texts(spark, folder)
    model = toxicity.fit_toxicity_model(texts_df, read_training_labels(spark, folder))
    return _select_predictions(toxicity.with_toxicity(texts_df, model), TOXIC_THRESHOLD)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label at a 0.5 threshold."""
    texts_df = _texts(spark, folder)
    model = quality.fit_quality_model(texts_df, read_training_labels(spark, folder))
    return _select_predictions(
        quality.with_quality_score(texts_df, model), quality.THRESHOLD
    )


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a digest of the regex matches, plus all detected spans."""
    texts_df = _texts(spark, folder)
    findings_df = pii.with_pii_spans(
        texts_df, pii.fit_pii_model(pii.with_pattern_spans(texts_df))
    )
    return findings_df.select(
        "doc_id",
        *_span_report_columns(col("pattern_spans"), col("spans"), PATTERN_KINDS),
    )


def cross_entropy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document against the high-quality subset relative to the full corpus; lower is more similar."""
    high_quality_df = read_training_labels(spark, folder).filter("quality = 1")
    return cross_entropy.cross_entropy_difference(
        _texts(spark, folder), high_quality_df
    )


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    return repetition.with_repetition_metrics(_texts(spark, folder)).drop(
        "text", "repeated_spans"
    )


def byte_pair_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded bytes."""
    tokenizer = bpe.ByteBpeTokenizer.from_file(
        _get_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    )
    return bpe.with_round_trip(_texts(spark, folder), tokenizer).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum doc_id in its group of exact and near duplicates."""
    groups_df = simhash.near_duplicate_groups(_texts(spark, folder))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the pattern matches, plus all detected spans."""
    texts_df = _texts(spark, folder)
    findings_df = secrets.with_secrets(
        texts_df,
        secrets.fit_randomness_model(secrets.generate_training_samples(texts_df)),
    )
    pattern_spans = F.filter("secrets", lambda span: span["kind"] != secrets.MODEL_KIND)
    return findings_df.select(
        "doc_id",
        *_span_report_columns(pattern_spans, col("secrets"), secrets.PATTERN_KINDS),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack documents into 2,048-token sequences and return each piece's sequence id and offset."""
    return packing.with_sequence_positions(
        build_checksummed_pieces(_texts(spark, folder), tokenizer_dir).drop("ids")
    )


def build_checksummed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces for packing and add ``ids_crc32``, a checksum of each piece's ``ids``."""
    chunker = packing.DocumentChunker(
        _get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), by_word=True
    )
    return packing.split_into_pieces(documents, chunker).withColumn(
        "ids_crc32", crc32("ids")
    )


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_documents(spark, folder).select("doc_id", "text")


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def _get_tokenizer_path(name: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _span_report_columns(
    pattern_spans: Column, all_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Build columns for per-kind counts and a digest of ``pattern_spans``, plus ``all_spans`` as a string."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_spans, kinds),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    ]
