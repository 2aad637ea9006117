"""Near-duplicate detection with SimHash fingerprints of word shingles (Charikar, 2002).

Texts are read once, and after that only fingerprints are shuffled. Fingerprints are deduplicated before the search,
so any number of exact duplicates costs the same to search as one document.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    md5,
    struct,
    to_json,
    unhex,
)

from hashmark.functions.expressions import quoted
from hashmark.llm.hamming import BITS, find_spanning_edges
from hashmark.llm.tasks import sanitize_text, with_text_columns
from hashmark.operators.components import connected_components
from hashmark.operators.lookups import lookup
from hashmark.runtime import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
# Number of shingle hashes unpacked into bits per batch.
SHINGLE_BATCH_SIZE = 1 << 15


def with_fingerprint(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text"
) -> DataFrame:
    """Add ``fingerprint``, a bigint holding the bitwise majority of the shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a shingle counts. A text
    with too few words forms one shingle. Tied bits are 0, and a text that is null or has no words has fingerprint 0.
    """
    return with_text_columns(
        documents,
        partial(_compute_fingerprints, shingle_words),
        "fingerprint bigint",
        text,
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id``, the minimum key in its connected component.

    Fingerprints are connected when their Hamming distance is at most ``max_distance``, and grouping is transitive.
    Texts without words are duplicates of each other. Rows with null keys are grouped like any other, and
    ``component_id`` is null only if every key in the group is null. Other columns are ignored.
    """
    texts_df = documents.select(
        col(quoted(key)).alias("id"), sanitize_text(text).alias("text")
    )
    fingerprints_df = materialize(
        with_fingerprint(texts_df, shingle_words).drop("text")
    )
    clusters_df = materialize(_cluster_fingerprints(fingerprints_df, max_distance))
    component_ids_df = clusters_df.groupBy("component").agg(
        F.min("id").alias("component_id")
    )
    mapping_df = lookup(clusters_df, component_ids_df, ["component"]).select(
        "fingerprint", "component_id"
    )
    return lookup(fingerprints_df, mapping_df, ["fingerprint"]).withColumnRenamed(
        "id", key
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, with its columns unchanged.

    The row with the smallest key is kept, with nulls last. Ties are broken deterministically by row content.
    """
    aliases = [f"column_{index}" for index in range(len(documents.columns))]
    key_col = col(quoted(key))
    digest = unhex(md5(concat(to_json(array(key_col)), sanitize_text(text))))
    sort_key = struct(
        key_col.isNull().alias("unnamed"), key_col.alias("key"), digest.alias("digest")
    )

    fingerprints_df = with_fingerprint(
        documents.select(sort_key.alias("id"), sanitize_text(text).alias("text")),
        shingle_words,
    )
    clusters_df = _cluster_fingerprints(
        materialize(fingerprints_df.drop("text")), max_distance
    )
    representatives_df = (
        clusters_df.groupBy("component")
        .agg(F.min("id")["digest"].alias("digest"))
        .select("digest")
    )

    candidates_df = (
        documents.select(digest, "*")
        .toDF("digest", *aliases)
        .join(representatives_df, "digest", "left_semi")
    )
    # Only rows with the same key and text are still tied here.
    tiebreak_cols = [
        alias
        for alias, name in zip(aliases, documents.columns, strict=True)
        if name != text
    ]
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(to_json(struct(*tiebreak_cols)))
    )
    return (
        candidates_df.withColumn("place", row_number)
        .filter("place = 1")
        .select(aliases)
        .toDF(*documents.columns)
    )


def _cluster_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``id`` and its connected ``component``."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("id").alias("id"))
    )
    components_df = connected_components(find_spanning_edges(distinct_df, max_distance))
    joined_df = lookup(distinct_df, components_df, {"fingerprint": "node"})
    return joined_df.withColumn("component", coalesce("component", "fingerprint"))


def _compute_fingerprints(
    shingle_words: int, texts: pa.LargeStringArray
) -> list[np.ndarray]:
    fingerprint_bits = np.zeros((len(texts), BITS), bool)
    for bits, text in zip(
        fingerprint_bits, texts.cast(pa.large_binary()).to_pylist(), strict=True
    ):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts = sum(
            _count_set_bits_by_position(hashes[start : start + SHINGLE_BATCH_SIZE])
            for start in range(0, len(hashes), SHINGLE_BATCH_SIZE)
        )
        bits[:] = bit_counts > len(hashes) // 2
    return [
        np.packbits(fingerprint_bits, axis=1, bitorder="little").view("<i8").ravel()
    ]


def _count_set_bits_by_position(hashes: np.ndarray) -> np.ndarray:
    """Count how many hashes have each bit set."""
    return (
        np.unpackbits(hashes.view(np.uint8), bitorder="little")
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
