"""Byte-level byte-pair encoding (BPE) and decoding, with merges ordered by a hierarchical-bitmap priority queue.

The segments of a pre-token form a linked list. Each mergeable pair of adjacent segments is queued in the bucket
for its rank, and find-first-set on a bitmap of non-empty buckets selects the next merge. Entries invalidated by a
merge are deleted lazily: they stay in the queue and are skipped when popped. Segments are never rescanned, so a
million-byte pre-token costs about as much per byte as a short one. No shuffle is required.
"""

import base64
from collections.abc import Iterator, Mapping
from itertools import chain, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from hashmark.functions.expressions import quoted
from hashmark.llm.memo import BoundedCache
from hashmark.llm.tasks import to_list_array, prepare_executors, with_text_columns
from hashmark.llm.words import raw_bytes

# A pre-token is a contraction, a run of letters, digits or symbols with an optional leading space, or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LEAF_BITS = 256
NONE = -1


class RankQueue:
    """Priority queue ordered by rank, then position. Iteration pops entries, including those pushed while iterating."""

    def __init__(self, num_ranks: int) -> None:
        self._buckets: dict[int, list[int]] = {}
        self._leaves = [0] * (
            num_ranks // LEAF_BITS + 1
        )  # One bit per non-empty bucket.
        self._root = 0  # One bit per non-zero leaf.
        self._unsorted: set[int] = set()
        self._draining = NONE

    def push(self, rank: int, position: int) -> None:
        if rank in self._buckets:
            self._buckets[rank].append(position)
        else:
            self._buckets[rank] = [position]
            leaf, bit = divmod(rank, LEAF_BITS)
            self._leaves[leaf] |= 1 << bit
            self._root |= 1 << leaf
        self._unsorted.add(rank)
        if rank <= self._draining:
            self._draining = NONE

    def __iter__(self) -> Iterator[tuple[int, int]]:
        while self._root:
            leaf = _lowest_set_bit(self._root)
            bit = _lowest_set_bit(self._leaves[leaf])
            self._draining = rank = leaf * LEAF_BITS + bit
            bucket = self._buckets[rank]
            if rank in self._unsorted:
                self._unsorted.remove(rank)
                bucket.sort(reverse=True)
            while bucket and self._draining == rank:
                yield rank, bucket.pop()
            if not bucket:
                del self._buckets[rank]
                self._leaves[leaf] ^= 1 << bit
                self._root ^= (not self._leaves[leaf]) << leaf


class ByteBpeTokenizer:
    """Byte-level BPE tokenizer in which a token's id is also its merge rank.

    Letters and digits are defined by the ``regex`` module's Unicode version. A tokenizer built on an older version
    treats newer characters as symbols, and may split around them differently.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._splitter = regex.compile(pattern)
        self._memo = BoundedCache()
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens.get, range(max(tokens) + 1)), pa.large_binary()
        )

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a tokenizer from a file with one base64-encoded token and its rank per line."""
        entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special token strings are treated as ordinary text."""
        pre_tokens = [
            self._splitter.findall(text, concurrent=False) for text in texts.to_pylist()
        ]
        data, offsets = raw_bytes(
            self._memo.look_up(list(chain.from_iterable(pre_tokens)), self._merge)
        )
        return to_list_array(
            data.view(np.int32), offsets[np.cumsum([0, *map(len, pre_tokens)])] // 4
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten().fill_null(NONE).to_numpy()
        vocab_size = len(self._tokens)
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= vocab_size))
        )
        data, token_offsets = raw_bytes(
            tokens.fill_null("\N{REPLACEMENT CHARACTER}".encode())
        )
        offsets = token_offsets[
            np.append(0, np.cumsum(ids.value_lengths().fill_null(0)))
        ]
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(ids),
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )

    def encoded_columns(self, texts: pa.Array) -> list[pa.Array]:
        return [self.encode(texts)]

    def round_trip_columns(self, texts: pa.Array) -> list[pa.Array]:
        ids = self.encode(texts)
        return [ids, self.decode(ids)]

    def _merge(self, pre_tokens: list[str]) -> list[bytes]:
        """Apply BPE merges and return each pre-token's ids as packed 32-bit integers.

        The pre-tokens are concatenated and share one queue, but merges never cross a pre-token boundary.
        """
        pieces = [piece.encode() for piece in pre_tokens]
        data = b"".join(pieces)
        offsets = np.cumsum([0, *map(len, pieces)]).tolist()
        get_rank = self._ranks.get
        queue = RankQueue(len(self._tokens))
        # A segment is indexed by the position of its first byte and ends where the next segment starts.
        ids = self._byte_ids[np.frombuffer(data, np.uint8)].tolist()
        next_pos = list(range(1, len(data) + 1))
        prev_pos = list(range(-1, len(data)))
        pending_ranks = [NONE] * len(data)
        for start in offsets:
            prev_pos[start] = NONE

        def enqueue_pair(left: int, stop: int) -> None:
            pending_ranks[left] = rank = get_rank(data[left:stop], NONE)
            if rank != NONE:
                queue.push(rank, left)

        for piece, (start, stop) in zip(pieces, pairwise(offsets), strict=True):
            if piece in self._ranks:
                ids[start:stop] = [self._ranks[piece], *[NONE] * (len(piece) - 1)]
            else:
                for position in range(start, stop - 1):
                    enqueue_pair(position, position + 2)

        for rank, left in queue:
            if pending_ranks[left] != rank:
                continue
            right = next_pos[left]
            next_pos[left] = successor = next_pos[right]
            ids[left], ids[right], pending_ranks[left], pending_ranks[right] = (
                rank,
                NONE,
                NONE,
                NONE,
            )
            if prev_pos[successor] != NONE:
                prev_pos[successor] = left
                enqueue_pair(left, next_pos[successor])
            if prev_pos[left] != NONE:
                enqueue_pair(prev_pos[left], successor)

        merged_ids = np.array(ids, np.int32)
        token_starts = np.flatnonzero(merged_ids != NONE)
        packed = merged_ids[token_starts].tobytes()
        return [
            packed[start:stop]
            for start, stop in pairwise(
                (4 * np.searchsorted(token_starts, offsets)).tolist()
            )
        ]


def with_token_ids(
    documents_df: DataFrame, tokenizer: ByteBpeTokenizer, text_col: str = "text"
) -> DataFrame:
    """Add ``ids``, each text's untruncated token ids (empty for null or empty text). Rank ties merge leftmost first."""
    return with_text_columns(
        documents_df, tokenizer.encoded_columns, "ids array<int>", text_col
    )


def with_decoded(
    df: DataFrame, tokenizer: ByteBpeTokenizer, ids_col: str = "ids"
) -> DataFrame:
    """Add ``decoded``, the bytes for each id list. Null lists decode to empty bytes, null or unknown ids to U+FFFD."""
    prepare_executors(df.sparkSession)
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.decode(id_lists).cast(pa.binary())

    return df.withColumn("decoded", decode(quoted(ids_col)))


def with_round_trip(
    documents_df: DataFrame, tokenizer: ByteBpeTokenizer, text_col: str = "text"
) -> DataFrame:
    """Add the columns of ``with_token_ids`` and ``with_decoded`` in a single Python UDF pass."""
    return with_text_columns(
        documents_df,
        tokenizer.round_trip_columns,
        "ids array<int>, decoded binary",
        text_col,
    )


def _lowest_set_bit(bitmap: int) -> int:
    return (bitmap & -bitmap).bit_length() - 1
