"""I-Match fingerprints with randomized lexicons (Chowdhury et al., 2002; Kolcz et al., 2004).

The lexicon contains terms with mid-range inverse document frequency (IDF): common words are uninformative, and the
rarest are mostly noise. A signature is the hash of a document's sorted, distinct lexicon terms, so it is invariant
to reordering, repetition and edits outside the lexicon. To tolerate other edits, additional signatures are computed
over random subsets of the lexicon. Subset sizes decrease geometrically, so that for both short and long documents
some subsets contain only a few of their terms.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode_outer,
    expr,
    lit,
    log,
    sha2,
    struct,
    unhex,
    when,
    zip_with,
)

from hashmark.functions.expressions import quoted
from hashmark.llm.tasks import to_list_array, text_udf, sanitize_text
from hashmark.llm.words import (
    distinct_per_text,
    hash_words,
    split_terms,
    sum_per_text,
    word_counts,
)
from hashmark.operators.lookups import lookup
from hashmark.runtime import materialize_measured

# Range of IDF, ln(documents / documents with the term): from one document in 20 to one in 10,000.
MIN_IDF, MAX_IDF = math.log(20), math.log(10_000)
# The first subset is the whole lexicon, and the size halves every SUBSETS_PER_HALVING subsets.
SUBSETS, SUBSETS_PER_HALVING = 64, 5
# Texts with fewer lexicon terms fall back to hashing all their terms, to avoid false matches between them.
MIN_TERMS = 5
# 32 MB at eight bytes per term.
MAX_BROADCAST_TERMS = 4_000_000


@dataclass(frozen=True)
class Lexicon:
    """A materialized DataFrame of term hashes in the column ``word``, and its row count."""

    terms: DataFrame
    size: int


def build_lexicon(
    documents_df: DataFrame,
    min_idf: float = MIN_IDF,
    max_idf: float = MAX_IDF,
    text_col: str = "text",
) -> Lexicon:
    """Select the terms in the inclusive IDF range that occur in at least two documents. Each row is one document."""
    idf = log(lit(documents_df.count()) / col("n_documents"))
    in_range_df = word_counts(documents_df, split_terms, text_col).where(
        (col("n_documents") > 1) & idf.between(min_idf, max_idf)
    )
    terms_df, metrics = materialize_measured(
        in_range_df.select("word"), {"terms": "count(*)"}
    )
    return Lexicon(terms_df, metrics["terms"])


def with_signatures(
    documents_df: DataFrame,
    lexicon: Lexicon,
    columns: dict[str, str] | None = None,
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add fingerprints; ``columns`` maps text columns to output columns, by default ``text`` to ``signatures``.

    A fingerprint is an array of ``SUBSETS`` bigints, with null where the text has no term in a subset. Terms are
    lowercased words without punctuation. Identical texts have identical fingerprints, and null or empty text gives
    all nulls. A lexicon of up to ``max_broadcast_terms`` terms is broadcast to avoid a shuffle. A larger one is
    joined to the terms, with the same result.
    """
    columns = columns or {"text": "signatures"}
    if lexicon.size > max_broadcast_terms:
        for text_col, output_col in columns.items():
            documents_df = _with_joined_signatures(
                documents_df, lexicon, text_col, output_col
            )
        return documents_df
    terms = pd.Index(lexicon.terms.toArrow()["word"].to_numpy())
    signature_udf = text_udf(
        documents_df.sparkSession,
        partial(_signature_columns, terms),
        "signatures array<bigint>",
    )
    return documents_df.withColumns(
        {
            output_col: signature_udf(sanitize_text(text_col))["signatures"]
            for text_col, output_col in columns.items()
        }
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction (0 to 1) of lexicon terms shared by two texts from their fingerprints.

    Each halving of the fraction of differing terms makes ``SUBSETS_PER_HALVING`` more signatures match, regardless
    of text length. Identical fingerprints have similarity 1.
    """
    left, right = (
        col(side) if isinstance(side, str) else side for side in (left, right)
    )
    num_matches = F.size(
        F.filter(zip_with(left, right, lambda x, y: x == y), lambda is_match: is_match)
    )
    return when(left == right, 1.0).otherwise(
        1 - F.pow(0.5, num_matches / SUBSETS_PER_HALVING)
    )


def signatures(terms: pa.ListArray) -> pa.ListArray:
    """Compute the fingerprint of each sorted list of distinct term hashes."""
    values = terms.flatten().to_numpy().view(np.uint64)
    offsets = np.append(0, np.cumsum(terms.value_lengths()))
    digests = np.zeros((len(terms), SUBSETS), np.uint64)
    is_empty = np.ones((len(terms), SUBSETS), bool)
    for subset in range(SUBSETS):
        members = np.flatnonzero(in_subset(values, subset))
        data, byte_offsets = values[
            members
        ].tobytes(), values.itemsize * np.searchsorted(members, offsets)
        non_empty_rows = np.flatnonzero(np.diff(byte_offsets))
        spans = pairwise([*byte_offsets[non_empty_rows].tolist(), len(data)])
        digests[non_empty_rows, subset] = [
            xxhash.xxh3_64_intdigest(data[start:stop], subset) for start, stop in spans
        ]
        is_empty[non_empty_rows, subset] = False
    return to_list_array(
        pa.array(digests.view(np.int64).ravel(), mask=is_empty.ravel()),
        SUBSETS * np.arange(len(terms) + 1),
    )


def in_subset(terms: np.ndarray, subset: int) -> np.ndarray:
    """Return a membership mask for unsigned term hashes. Each subset is sampled using its own odd multiplier."""
    rehashed = terms * np.uint64(xxhash.xxh3_64_intdigest(b"subset", subset) | 1)
    return rehashed <= np.uint64(int(2.0 ** (64 - subset / SUBSETS_PER_HALVING)) - 1)


def _sorted_terms(
    texts: pa.LargeStringArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct term hashes, each text's indices into them, and the per-text offsets."""
    words = split_terms(texts)
    terms, term_indices = np.unique(
        hash_words(words.distinct).view(np.int64), return_inverse=True
    )
    return terms, *distinct_per_text(
        words.owners, term_indices[words.codes], len(texts)
    )


def _signature_columns(
    lexicon: pd.Index, texts: pa.LargeStringArray
) -> list[pa.ListArray]:
    terms, term_indices, offsets = _sorted_terms(texts)
    in_lexicon = (lexicon.get_indexer(terms) >= 0)[term_indices]
    below_min_terms = sum_per_text(in_lexicon.astype(np.int64), offsets) < MIN_TERMS
    selected = np.flatnonzero(in_lexicon | np.repeat(below_min_terms, np.diff(offsets)))
    return [
        signatures(
            to_list_array(
                terms[term_indices[selected]], np.searchsorted(selected, offsets)
            )
        )
    ]


def _term_columns(texts: pa.LargeStringArray) -> list[pa.ListArray]:
    terms, term_indices, offsets = _sorted_terms(texts)
    return [to_list_array(terms[term_indices], offsets)]


def _with_joined_signatures(
    documents_df: DataFrame, lexicon: Lexicon, text_col: str, output_col: str
) -> DataFrame:
    @arrow_udf("array<bigint>")
    def compute_signatures(terms: pa.Array) -> pa.Array:
        return signatures(terms)

    digest = unhex(sha2(sanitize_text(text_col), 256)).alias("digest")
    terms_udf = text_udf(
        documents_df.sparkSession, _term_columns, "terms array<bigint>"
    )
    words_df = documents_df.select(
        digest, explode_outer(terms_udf(sanitize_text(text_col))["terms"]).alias("word")
    ).distinct()
    flagged_df = lookup(
        words_df, lexicon.terms.withColumn("listed", col("word")), ["word"]
    )
    terms_expr = f"sort_array(if(count(listed) < {MIN_TERMS}, collect_list(word), collect_list(listed)))"
    signatures_df = flagged_df.groupBy("digest").agg(
        compute_signatures(expr(terms_expr)).alias("found")
    )

    joined_df = lookup(
        documents_df.select(digest, struct("*").alias("row")), signatures_df, ["digest"]
    )
    return joined_df.select(
        col("row").withField(quoted(output_col), col("found")).alias("row")
    ).select("row.*")
