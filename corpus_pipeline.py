"""Pipeline that filters, deduplicates, redacts and packs a raw corpus into training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. Every stage except
the last preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hashmark.llm import packing, pii, quality, repetition, simhash
from hashmark.llm.queries import (
    build_checksummed_pieces,
    read_documents,
    read_training_labels,
)
from hashmark.runtime import materialize


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. All are kept if there are no training labels."""
    return quality.drop_low_quality(
        docs, quality.fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def keep_unrepetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the repetition rules, including those with null, empty or very short text."""
    return repetition.drop_repetitive(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping the lowest doc_id in each group."""
    return simhash.drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``."""
    model = pii.fit_pii_model(pii.with_pattern_spans(docs))
    return pii.redact_pii(docs, model).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 2,048-token sequence."""
    return packing.with_sequence_positions(build_checksummed_pieces(docs))


STAGES = [
    ("quality_classifier", keep_good_prose),
    ("quality_rules", keep_unrepetitive),
    ("simhash_near_dedup", keep_one_copy),
    ("pii", redact),
    ("best_fit_packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, materializing each output as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
