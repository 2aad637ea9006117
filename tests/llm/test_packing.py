from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hashmark.llm.packing import (
    TOKEN,
    PackingPlan,
    DocumentChunker,
    assemble_sequences,
    split_into_pieces,
    with_sequence_positions,
)
from hashmark.llm.queries import PACKING_TOKENIZER
from hashmark.runtime import literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, TOKENIZERS, create_documents_df, prose
from tests.support.compare import rows_of
from tests.support.disturb import LARGE_DATA_CONF, settings


def reference_packing(lengths, capacity):
    """Bin-pack the pieces one at a time and return the sorted sequence lengths."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    sequences = []
    while large_lengths:
        sequences.append([large_lengths.pop()])
        if candidate_lengths := [
            length for length in large_lengths if length + sequences[-1][0] <= capacity
        ]:
            large_lengths.remove(candidate_lengths[-1])
            sequences[-1].append(candidate_lengths[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_sequences := [
            sequence for sequence in sequences if sum(sequence) + length <= capacity
        ]:
            max(candidate_sequences, key=sum).append(length)
        else:
            sequences.append([length])
    return sorted(map(sum, sequences))


def get_sequence_lengths(placements):
    """Return sorted sequence lengths from (sequence, offset, length) rows, asserting no gaps or overlaps."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return sorted(map(sum, sequences.values()))


@given(st.lists(st.tuples(st.integers(1, 30), st.integers(1, 12)), max_size=12))
def test_histogram_plan_matches_reference_packing(groups):
    lengths = [length for length, count in groups for _ in range(count)]
    plan = PackingPlan(Counter(lengths), 30)
    placements = [
        (
            first_sequence + rank // per_sequence,
            offset + rank % per_sequence * length,
            length,
        )
        for length, _, piece_count, first_sequence, per_sequence, offset in plan.placements
        for rank in range(piece_count)
    ]
    assert get_sequence_lengths(placements) == reference_packing(lengths, 30)
    assert plan.sequences == len(get_sequence_lengths(placements))


def test_plan_stays_small_for_a_trillion_pieces():
    histogram = {length: 10**12 // (length + 50) for length in range(1, 2049)}
    plan = PackingPlan(histogram)
    assert len(plan.placements) < 20_000
    assert plan.sequences * 2048 < 1.001 * sum(
        length * count for length, count in histogram.items()
    )


@pytest.mark.parametrize("partitions", ["3", "40"])
def test_packing_skewed_lengths_is_independent_of_partition_count(spark, partitions):
    length_expr = "if(id % 3 = 0, 9, id * id % 61 + 1) AS length"
    pieces_df = spark.range(1500).selectExpr(
        "id DIV 2 AS doc_id", "0 AS piece", length_expr
    )
    with settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": partitions}
    ):
        placements = rows_of(
            with_sequence_positions(pieces_df, 64), "sequence_id", "offset", "length"
        )
    assert get_sequence_lengths(placements) == reference_packing(
        [row.length for row in pieces_df.collect()], 64
    )


def test_invalid_lengths_get_null_positions(spark):
    rows = [(1, 0, None, "old"), (2, 0, 0, "old"), (3, 0, 65, "old"), (4, 0, 64, "old")]
    positions_df = with_sequence_positions(
        literal_table(spark, rows, "doc_id int, piece int, length int, offset string"),
        64,
    )
    assert rows_of(
        positions_df.filter("sequence_id IS NULL AND offset IS NULL"), "doc_id"
    ) == [(1,), (2,), (3,)]
    assert rows_of(positions_df.filter("doc_id = 4"), "sequence_id", "offset") == [
        (0, 0)
    ]


@pytest.mark.parametrize("by_word", [True, False])
def test_pieces_match_tokenizer_ids_and_round_trip_through_sequences(spark, by_word):
    tokenizer = Tokenizer.from_file(str(TOKENIZERS / PACKING_TOKENIZER))
    tokenizer.encode_special_tokens = True
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(prose(seed, 7 * seed) for seed in range(12)),
    ]
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]

    chunker = DocumentChunker(TOKENIZERS / PACKING_TOKENIZER, 64, by_word=by_word)
    positions_df = with_sequence_positions(
        split_into_pieces(create_documents_df(spark, texts), chunker), 64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(positions_df).collect()
    }
    placements = rows_of(
        positions_df, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    )
    assert [
        (
            doc_id,
            piece,
            start,
            np.frombuffer(sequences[sequence_id].ids, TOKEN)[
                offset : offset + length
            ].tolist(),
        )
        for doc_id, piece, start, sequence_id, offset, length in placements
    ] == [
        (doc_id, start // 64, start, ids[start : start + 64])
        for doc_id, ids in enumerate(encoded)
        for start in range(0, len(ids), 64)
    ]
    lengths = [
        position[-1]
        for position in sorted(row[3:] for row in placements)
        if position[0] == max(sequences)
    ]
    assert sequences[max(sequences)].offsets == [0, *accumulate(lengths[:-1])]
