"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence capacity.

A sequence holds at most two pieces longer than a third of its capacity, so these are paired first: in descending
length order, each gets the longest partner that fits. Smaller pieces are then packed with best-fit decreasing.

Pieces of equal length are interchangeable, so one global plan is computed from the length histogram, whose size
depends only on the capacity. Spark then assigns the pieces to their planned positions. Partition boundaries never
leave a sequence partially filled, and the number of sequences does not depend on the cluster.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)
from tokenizers import Tokenizer

from hashmark.functions.expressions import quoted
from hashmark.llm.memo import BoundedCache
from hashmark.llm.tasks import to_list_array, text_udf, sanitize_text
from hashmark.llm.words import raw_bytes, split_before_punctuation
from hashmark.runtime import literal_table, materialize, shuffle_partitions

CAPACITY = 2048
TOKEN = np.dtype("<u4")
# Per-worker memory limit for the tokenized word cache.
MEMO_BYTES = 192 << 20
# Salt buckets are hash-partitioned, so each task needs many of them to balance the load.
SALT_BUCKETS_PER_TASK = 32


class DocumentChunker:
    """Tokenizes documents with a ``tokenizers`` file, appends ``end_id``, and splits them every ``capacity`` tokens.

    Special token strings are treated as plain text. Set ``by_word`` only for a tokenizer that drops whitespace and
    splits both on whitespace and where punctuation follows a letter or digit. Each distinct word is then tokenized
    once, which is several times faster.
    """

    def __init__(
        self,
        path: str | Path,
        capacity: int = CAPACITY,
        end_id: int = 0,
        *,
        by_word: bool = False,
    ) -> None:
        self.capacity = capacity
        self._end_id = end_id
        self._by_word = by_word
        self._tokenizer = Tokenizer.from_file(str(path))
        self._memo = BoundedCache(MEMO_BYTES)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ignores_case = (
            bool(self._tokenizer.normalizer)
            and self._tokenizer.normalizer.normalize_str("A") == "a"
        )

    def __call__(self, texts: pa.LargeStringArray) -> list[pa.ListArray]:
        # This setting is not serialized with the tokenizer, so it must be set on the executor.
        self._tokenizer.encode_special_tokens = True
        token_bytes, offsets = (
            self._word_by_word(texts) if self._by_word else self._text_by_text(texts)
        )
        ids = np.insert(
            token_bytes.view(TOKEN), offsets[1:] // TOKEN.itemsize, self._end_id
        )
        offsets = offsets // TOKEN.itemsize + np.arange(len(offsets))

        starts = [
            start
            for doc_start, doc_end in pairwise(offsets.tolist())
            for start in range(doc_start, doc_end, self.capacity)
        ]
        byte_offsets = np.array([*starts, len(ids)]) * TOKEN.itemsize
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(starts),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
        )
        return [to_list_array(pieces, np.searchsorted(starts, offsets))]

    def _text_by_text(
        self, texts: pa.LargeStringArray
    ) -> tuple[np.ndarray, np.ndarray]:
        encoded = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return raw_bytes(
            pa.array(
                [np.array(ids, TOKEN).tobytes() for ids in encoded], pa.large_binary()
            )
        )

    def _word_by_word(
        self, texts: pa.LargeStringArray
    ) -> tuple[np.ndarray, np.ndarray]:
        words = split_before_punctuation(texts)
        distinct = words.distinct
        if self._ignores_case:
            distinct = pc.if_else(
                pc.string_is_ascii(distinct), pc.ascii_lower(distinct), distinct
            )
        encoded = self._memo.look_up(
            distinct.to_numpy(zero_copy_only=False).tolist(), self._encode_words
        )
        token_bytes, word_offsets = raw_bytes(encoded.take(words.codes))
        return token_bytes, word_offsets[words.bounds]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        token_bytes = np.array(encoding.ids, TOKEN).tobytes()
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * TOKEN.itemsize
        )
        return [token_bytes[start:stop] for start, stop in pairwise(offsets.tolist())]


class Placement(NamedTuple):
    """Assigns equal-length ``pieces``, starting at ``first_rank``, to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """A run of consecutive sequences with the same layout and remaining capacity (``gap``)."""

    gap: int
    first: int
    size: int


class PackingPlan:
    """A bin-packing plan for a histogram of piece lengths: the ``placements`` and the number of ``sequences`` used.

    Each length creates at most three sequence runs, and a run holds fewer than sqrt(2 * capacity) distinct
    lengths, so the number of placements is bounded regardless of the number of pieces.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int = CAPACITY) -> None:
        self.placements: list[Placement] = []
        self.sequences = 0
        self._capacity = capacity
        self._total = histogram
        self._left = Counter(histogram)
        self._runs: list[_SequenceRun] = []
        for length in sorted(histogram, reverse=True):
            while self._left[length]:
                (self._match if 3 * length > capacity else self._best_fit)(length)

    def _match(self, length: int) -> None:
        for partner_length in range(
            min(length, self._capacity - length), self._capacity // 3, -1
        ):
            num_pairs = (
                self._left[length] // 2
                if partner_length == length
                else min(self._left[length], self._left[partner_length])
            )
            if num_pairs:
                insort(
                    self._runs,
                    self._fill(
                        self._fill(self._open(num_pairs), length, 1), partner_length, 1
                    ),
                )
                return
        insort(self._runs, self._fill(self._open(self._left[length]), length, 1))

    def _best_fit(self, length: int) -> None:
        """Pack as many pieces as possible into the best-fitting run, which stays the best fit until no more fit."""
        best_index = bisect_left(self._runs, (length,))
        run = self._runs.pop(best_index) if best_index < len(self._runs) else None
        per_sequence = min(
            (run.gap if run else self._capacity) // length, self._left[length]
        )
        num_sequences = self._left[length] // per_sequence
        run = run or self._open(num_sequences)
        if num_sequences < run.size:
            insort(
                self._runs,
                _SequenceRun(
                    run.gap, run.first + num_sequences, run.size - num_sequences
                ),
            )
        insort(
            self._runs,
            self._fill(
                run._replace(size=min(num_sequences, run.size)), length, per_sequence
            ),
        )

    def _open(self, size: int) -> _SequenceRun:
        self.sequences += size
        return _SequenceRun(self._capacity, self.sequences - size, size)

    def _fill(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        rank = self._total[length] - self._left[length]
        self.placements.append(
            Placement(
                length,
                rank,
                per_sequence * run.size,
                run.first,
                per_sequence,
                self._capacity - run.gap,
            )
        )
        self._left[length] -= per_sequence * run.size
        return run._replace(gap=run.gap - per_sequence * length)


def split_into_pieces(
    documents: DataFrame,
    chunker: DocumentChunker,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per piece: ``key``, zero-based ``piece`` index, ``start`` in the document, ``length`` and ``ids``.

    ``ids`` holds little-endian uint32 token ids. A null or empty text yields one piece containing only the end id.
    Duplicate rows yield duplicate pieces, null keys are preserved, and other columns are dropped.
    """
    pieces = text_udf(documents.sparkSession, chunker, "pieces array<binary>")(
        sanitize_text(text)
    )["pieces"]
    exploded_df = documents.select(
        quoted(key), posexplode(pieces).alias("piece", "ids")
    )
    start_expr = f"bigint(piece) * {chunker.capacity} AS start"
    length_expr = f"length(ids) DIV {TOKEN.itemsize} AS length"
    return exploded_df.selectExpr(quoted(key), "piece", start_expr, length_expr, "ids")


def with_sequence_positions(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    order: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Add each piece's zero-based ``sequence_id`` and ``offset``. Sequences are filled contiguously from offset 0.

    ``pieces`` must contain ``length`` and the ``order`` columns, which break ties between pieces of equal
    length. Both added columns are null for a piece whose length is null, below 1 or above ``capacity``.
    """
    spark = pieces.sparkSession
    length = col("length").cast("bigint")
    materialized_df = materialize(
        pieces.select(
            when(length.between(1, capacity), length).otherwise(0).alias("length"),
            struct(*map(quoted, order)).alias("order"),
            struct("*").alias("row"),
        )
    )
    histogram = dict(materialized_df.groupBy("length").count().collect())
    plan = PackingPlan(
        {length: count for length, count in histogram.items() if length}, capacity
    )
    schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    placements_df = literal_table(spark, plan.placements, schema).withColumnRenamed(
        "length", "planned"
    )

    join_condition = (
        "length = planned AND rank >= first_rank AND rank < first_rank + pieces"
    )
    joined_df = _rank_within_length(materialized_df, histogram).join(
        broadcast(placements_df), expr(join_condition), "left"
    )
    return joined_df.selectExpr(
        *(
            f"row.{quoted(name)}"
            for name in pieces.columns
            if name.lower() not in ("sequence_id", "offset")
        ),
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and the start ``offsets`` of its pieces."""
    parts = array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    sequences_df = (
        pieces.filter("sequence_id IS NOT NULL").groupBy("sequence_id").agg(parts)
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return sequences_df.select(
        "sequence_id", col("parts.offset").alias("offsets"), ids.alias("ids")
    )


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank pieces from 0 within each length, salting each length in proportion to its share of pieces or tokens."""
    total_pieces = sum(histogram.values()) or 1
    total_tokens = sum(length * count for length, count in histogram.items()) or 1
    lengths = range(max(histogram, default=0) + 1)
    target_buckets = SALT_BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)
    shares = (
        histogram.get(length, 0) * max(1 / total_pieces, length / total_tokens)
        for length in lengths
    )
    bucket_counts = ", ".join(str(int(share * target_buckets) + 1) for share in shares)
    salted_df = df.withColumn(
        "lane", expr(f"pmod(xxhash64(`order`), array({bucket_counts})[length])")
    )

    bucket_sizes_df = salted_df.groupBy("length", "lane").agg(
        F.count("*").alias("size")
    )
    bucket_offset = F.sum("size").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("size")
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("order")
    )
    ranked_df = salted_df.withColumn("in_lane", rank_in_bucket).join(
        bucket_sizes_df.withColumn("before", bucket_offset), ["length", "lane"]
    )
    return ranked_df.selectExpr("length", "before + in_lane - 1 AS rank", "row")
