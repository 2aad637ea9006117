"""Compute corpus-wide totals for the n-grams in each block of documents.

This is a group-by followed by a join back to the source blocks, in two shuffles:

1. each block counts its n-grams and sends the partial counts to the shards that own their hash ranges;
2. each shard sums the partial counts and returns the totals to each block, in the order that the block sent them.

Pre-aggregation limits even the most frequent n-gram to one entry per block, which avoids key skew. All entries sent
from one block to one shard are serialized as one compressed row, several times smaller than one row per n-gram. With
very many shards those rows would become tiny, so a tree aggregation first combines the counts of neighbouring blocks.
"""

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from hashmark.runtime import shuffle_partitions

# Maximum number of shards that one block sends counts to.
MAX_FAN_OUT = 16_384
BLOCKS_PER_TASK = 64
# ``block`` is the destination and ``peer`` the sender. Shards are addressed as blocks that hold counts, not documents.
MESSAGE_SCHEMA = "block int, peer int, counts binary"

# Returns a uint64 array with one row per distinct n-gram in a block (its hash, then its counts), sorted by hash.
CountFunction = Callable[[pa.Table], np.ndarray]


def group_by_block(df: DataFrame, num_blocks: int) -> GroupedData:
    """Group by the zero-based ``block`` column, distributing blocks evenly across partitions."""
    num_partitions = max(
        shuffle_partitions(df.sparkSession), num_blocks // BLOCKS_PER_TASK
    )
    return df.repartitionById(num_partitions, "block").groupBy(col("block"))


def compute_corpus_totals(
    groups: GroupedData,
    count_ngrams: CountFunction,
    num_blocks: int,
    max_fan_out: int = MAX_FAN_OUT,
) -> GroupedData:
    """Return corpus totals per ``group_by_block`` group, grouped the same way. Read them with ``decode_block_totals``."""
    num_levels = max(1, math.ceil(math.log(num_blocks, max_fan_out)))
    fan_out = math.ceil(num_blocks ** (1 / num_levels))

    def aggregate_level(
        senders: GroupedData, count_fn: CountFunction, num_ranges: int
    ) -> GroupedData:
        messages_df = senders.applyInArrow(
            lambda table: _split_by_hash_range(
                table["block"][0].as_py(), count_fn(table), num_ranges
            ),
            MESSAGE_SCHEMA,
        )
        shards = group_by_block(messages_df, num_blocks)
        if num_ranges >= num_blocks:
            return group_by_block(
                shards.applyInArrow(
                    lambda tallies: _build_responses(tallies, None), MESSAGE_SCHEMA
                ),
                num_blocks,
            )
        next_level_totals = aggregate_level(
            shards, lambda tallies: _merge_counts(tallies)[0], num_ranges * fan_out
        )
        return group_by_block(
            shards.cogroup(next_level_totals).applyInArrow(
                _build_responses, MESSAGE_SCHEMA
            ),
            num_blocks,
        )

    return aggregate_level(groups, count_ngrams, fan_out)


def decode_block_totals(responses: pa.Table) -> np.ndarray:
    """Decode a block's responses into corpus totals, in the same row order as its partial counts."""
    return np.concatenate(
        [
            _deserialize_counts(counts)
            for counts in responses.sort_by("peer")["counts"].to_pylist()
        ]
    )


def _split_by_hash_range(
    block_id: int, entries: np.ndarray, num_ranges: int
) -> pa.Table:
    """Split a block's entries into ``num_ranges`` equal hash ranges, returning one message per non-empty range."""
    range_ids, starts = np.unique(
        (entries[:, 0] >> 32) * num_ranges >> 32, return_index=True
    )
    parts = [entries[start:stop] for start, stop in pairwise([*starts, None])]
    return _build_messages(
        block_id - block_id % num_ranges + range_ids,
        np.full(len(range_ids), block_id),
        parts,
    )


def _merge_counts(tallies: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sum partial counts by hash. Return the sums and, for each message, its entries' row indices in them."""
    parts = [_deserialize_counts(counts) for counts in tallies["counts"].to_pylist()]
    hashes, *counts = np.concatenate(parts).T
    distinct_hashes, inverse_indices = np.unique(hashes, return_inverse=True)
    sums = np.column_stack(
        [
            distinct_hashes,
            *(
                np.bincount(inverse_indices, column).astype(np.uint64)
                for column in counts
            ),
        ]
    )
    return sums, np.split(
        inverse_indices, np.cumsum([len(part) for part in parts])[:-1]
    )


def _build_responses(tallies: pa.Table, further: pa.Table | None) -> pa.Table:
    """Build each sender's response from the next level's totals (``further``) if given, or else this shard's sums."""
    sums, row_indices = _merge_counts(tallies)
    totals = sums[:, 1:] if further is None else decode_block_totals(further)
    return _build_messages(
        tallies["peer"].to_numpy(),
        tallies["block"].to_numpy(),
        [totals[indices] for indices in row_indices],
    )


def _build_messages(
    destinations: np.ndarray, senders: np.ndarray, parts: list[np.ndarray]
) -> pa.Table:
    counts = pa.array(map(_serialize_counts, parts), pa.binary())
    return pa.table(
        {
            "block": destinations.astype(np.int32),
            "peer": senders.astype(np.int32),
            "counts": counts,
        }
    )


def _serialize_counts(entries: np.ndarray) -> bytes:
    """Serialize as a column count followed by compressed data, byte-transposed so that similar bytes are adjacent."""
    return bytes([entries.shape[1]]) + zstandard.compress(
        entries.view(np.uint8).T.tobytes(), 1
    )


def _deserialize_counts(payload: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        8 * payload[0], -1
    )
    return byte_planes.T.copy().view(np.uint64)
