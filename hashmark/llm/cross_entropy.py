"""Score documents by cross-entropy difference between a target and a background n-gram model (Moore and Lewis, 2010).

The background model is trained on all documents, and the target model on a subset chosen by the caller. Both use
the same vocabulary, order and smoothing, and background counts are scaled to the size of the target. Scoring is
leave-one-out, so a document gains no advantage from being in a model's training data.

N-grams are not pruned, and the models are not broadcast because both grow with the corpus. Documents are
hash-partitioned into blocks of bounded size, and ``ngram_totals`` joins each block to the counts that it needs.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from hashmark.functions.expressions import quoted
from hashmark.llm.ngram_totals import (
    MAX_FAN_OUT,
    group_by_block,
    compute_corpus_totals,
    decode_block_totals,
)
from hashmark.llm.tasks import sanitize_text
from hashmark.llm.words import hash_words, split_tokens, sum_per_text, word_counts
from hashmark.operators.lookups import lookup
from hashmark.runtime import materialize, shuffle_partitions

ORDER = 2
# Weight of the next lower-order estimate when smoothing an n-gram probability, in pseudo-counts.
PRIOR_WEIGHT = 200.0
# Additive smoothing constant applied to every word in the vocabulary.
WORD_PRIOR = 0.1
BLOCK_NGRAMS = 1_500_000
# Skew threshold: if any key (including null) has more rows, blocks are assigned per row, at the cost of a join.
MAX_ROWS_PER_KEY = 100
# Hashes of the boundary token, which starts and ends each text, and of the empty n-gram, which counts all tokens.
BOUNDARY = np.uint64(0x9E3779B97F4A7C15)
EMPTY = np.uint64(0)


def cross_entropy_difference(
    documents_df: DataFrame,
    target: DataFrame,
    order: int = ORDER,
    *,
    block_ngrams: int = BLOCK_NGRAMS,
    max_fan_out: int = MAX_FAN_OUT,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score every row of ``documents_df``, training the target model on the rows whose ``key`` is in ``target``.

    The result has ``key``, ``in_target``, ``n_tokens``, the mean losses ``target_entropy`` and
    ``background_entropy`` in bits per token, and ``score`` (target minus background). A lower score means the
    document is closer to the target. Tokens are unnormalized words and punctuation runs, plus an end-of-text token.

    Null or empty text has only the end-of-text token. Duplicate rows are each counted and scored, a null key is
    never in the target, and other columns are ignored. With an empty target, both models are uniform and every
    score is 0. ``block_ngrams`` controls memory per task; neither it nor ``max_fan_out`` affects the result.
    """
    if order < 1:
        raise ValueError(f"an n-gram model has an order of 1 or more, not {order}")
    key_col = col(quoted(key)).alias("key")
    texts = documents_df.select(key_col, sanitize_text(text).alias("text"))
    target_keys_df = (
        target.select(key_col.try_cast(texts.schema["key"].dataType))
        .toDF("key")
        .dropna()
        .distinct()
    )
    num_words, num_tokens = (
        word_counts(texts, split_tokens)
        .selectExpr("count(*)", "coalesce(sum(n_occurrences), 0)")
        .first()
    )
    num_rows, max_key_count = (
        texts.groupBy("key")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .fillna(0)
        .first()
    )
    blocks = max(
        order * (num_tokens + num_rows) // block_ngrams + 1,
        shuffle_partitions(documents_df.sparkSession),
    )
    assign_blocks = (
        _assign_blocks_by_key
        if max_key_count <= MAX_ROWS_PER_KEY
        else _assign_blocks_by_row
    )
    models = _ModelStats(order, num_words + 1)
    groups = group_by_block(assign_blocks(texts, target_keys_df, blocks), blocks)

    output_schema = f"""
        key {texts.schema["key"].dataType.simpleString()}, in_target boolean, n_tokens bigint,
        target_entropy double, background_entropy double, score double
    """
    cogrouped = groups.cogroup(
        compute_corpus_totals(groups, models.tally, blocks, max_fan_out)
    )
    return cogrouped.applyInArrow(
        lambda rows, totals: models.score(rows, totals), output_schema
    ).withColumnRenamed("key", key)


def _assign_blocks_by_key(
    texts: DataFrame, listed: DataFrame, blocks: int
) -> DataFrame:
    """Assign blocks by key hash, adding the target keys in ``listed`` as null-text marker rows to avoid a join."""
    combined_df = texts.unionByName(listed, allowMissingColumns=True)
    return combined_df.withColumn("block", expr(f"int(pmod(xxhash64(key), {blocks}))"))


def _assign_blocks_by_row(
    texts: DataFrame, listed: DataFrame, blocks: int
) -> DataFrame:
    """Assign blocks per row to handle skewed keys, adding null-text marker rows for the target keys in ``listed``.

    The assignment is materialized so that a task retry cannot change it.
    """
    block = expr(f"int(pmod(xxhash64(monotonically_increasing_id()), {blocks}))")
    assigned_df = materialize(
        lookup(texts, listed.withColumn("is_listed", lit(True)), ["key"]).withColumn(
            "block", block
        )
    )
    markers_df = assigned_df.where("is_listed").select("key", "block").distinct()
    return assigned_df.drop("is_listed").unionByName(
        markers_df, allowMissingColumns=True
    )


class _NgramBlock:
    """Hashed n-grams for a block of documents: one empty n-gram per document, and one n-gram per token and order."""

    def __init__(self, rows: pa.Table, order: int) -> None:
        documents = rows.filter(pc.is_valid(rows["text"]))
        self.keys = documents["key"]
        self.in_target = pc.is_in(
            self.keys, rows["key"].filter(pc.is_null(rows["text"]))
        ).to_numpy()
        words = split_tokens(documents["text"].cast(pa.large_string()).combine_chunks())
        tokens = np.insert(
            hash_words(words.distinct)[words.codes], words.bounds[1:], BOUNDARY
        )
        self.lengths = words.counts + 1
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.token_owners = np.repeat(np.arange(len(self.lengths)), self.lengths)

        hashes = [np.full(len(self.lengths), EMPTY), tokens]
        while len(hashes) <= order:
            hashes.append(
                _mix_hashes(self.shifted(hashes[-1], BOUNDARY) + len(hashes)) + tokens
            )
        self.ngrams, self.codes = np.unique(np.concatenate(hashes), return_inverse=True)
        self.sections = np.split(
            self.codes, len(self.lengths) + len(tokens) * np.arange(order)
        )

    def shifted(self, values: np.ndarray, fill_value: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        lagged = np.roll(values, 1, axis=-1)
        lagged[..., self.bounds[:-1]] = fill_value
        return lagged


@dataclass(frozen=True)
class _ModelStats:
    """The n-gram order and vocabulary size, shared by both models and sent to every task."""

    order: int
    vocabulary: int

    def tally(self, rows: pa.Table) -> np.ndarray:
        """Return a block's n-gram hashes in ascending order, with their target and background counts."""
        block = _NgramBlock(rows, self.order)
        counts = np.zeros((2, len(block.ngrams)))
        for codes in block.sections[1:]:
            counts[0] += np.bincount(
                codes, block.in_target[block.token_owners], len(block.ngrams)
            )
            counts[1] += np.bincount(codes, minlength=len(block.ngrams))
        counts[:, :1] = [[block.lengths[block.in_target].sum()], [block.lengths.sum()]]
        return np.column_stack([block.ngrams, *counts.astype(np.uint64)])

    def score(self, rows: pa.Table, encoded_totals: pa.Table) -> pa.Table:
        block = _NgramBlock(rows, self.order)
        totals = (
            decode_block_totals(encoded_totals).T.astype(np.float64)
            if len(encoded_totals)
            else np.empty((2, 0))
        )
        in_model = np.stack([block.in_target, np.ones_like(block.in_target)])
        doc_indices = block.token_owners

        # Row 0 is the target model and row 1 the background model. Both exclude the document being scored.
        sizes = totals[:, block.sections[0]] - in_model * block.lengths
        scales = (sizes[0] / np.maximum(sizes, 1))[:, doc_indices]
        likelihood, weight, context_counts, start_counts = (
            1 / self.vocabulary,
            WORD_PRIOR * self.vocabulary,
            sizes[0, doc_indices],
            None,
        )
        for codes in block.sections[1:]:
            doc_ngram_ids, _ = pd.factorize(codes * len(block.lengths) + doc_indices)
            counts = (
                totals[:, codes]
                - in_model[:, doc_indices] * np.bincount(doc_ngram_ids)[doc_ngram_ids]
            ) * scales
            likelihood = (counts + weight * likelihood) / (context_counts + weight)
            # Start-of-text counts equal end-of-text counts, and each n-gram is the context for the next token.
            start_counts = (
                counts[:, block.bounds[1:] - 1]
                if start_counts is None
                else start_counts
            )
            weight = PRIOR_WEIGHT
            context_counts = block.shifted(counts, start_counts)

        target, background = (
            sum_per_text(-np.log2(probs), block.bounds) / block.lengths
            for probs in likelihood
        )
        metrics = {
            "target_entropy": target,
            "background_entropy": background,
            "score": target - background,
        }
        return pa.table(
            {
                "key": block.keys,
                "in_target": block.in_target,
                "n_tokens": block.lengths,
                **metrics,
            }
        )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that an n-gram's hash depends on its word order."""
    hashes = (hashes ^ hashes >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ hashes >> 27) * np.uint64(0x94D049BB133111EB)
    return hashes ^ hashes >> 31
