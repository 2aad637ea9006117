import random
import re
from itertools import combinations

import pytest
import xxhash

from hashmark.llm.hamming import partition_into_cells, find_spanning_edges
from hashmark.llm.simhash import drop_near_duplicates, near_duplicate_groups
from hashmark.runtime import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted,
    prose,
    words_of,
)
from tests.support.compare import rows_of
from tests.support.disturb import LARGE_DATA_CONF, settings


def reference_fingerprint(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_component_labels(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return [min(components[node]) for node in nodes]


def create_fingerprint_df(spark, fingerprints):
    signed_rows = [
        ((fingerprint + 2**63) % 2**64 - 2**63,) for fingerprint in fingerprints
    ]
    return literal_table(spark, signed_rows, "fingerprint bigint").coalesce(1)


def generate_fingerprint_chains():
    """Generate chains that flip 1-5 bits per step. Half flip only the leading bits, which determine the cell."""
    rng = random.Random(0)
    fingerprints = {0, 2**64 - 1}
    for chain_index in range(30):
        fingerprint = rng.getrandbits(64)
        for _ in range(10):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(52 * (chain_index % 2), 64), rng.randint(1, 5)
                )
            )
            fingerprints.add(fingerprint)
    return sorted(fingerprints)


@pytest.mark.parametrize(
    ("radius", "cell_variants"),
    [(0, 10**7), (2, 10**7), (3, 10**7), (3, 15_000), (4, 10**7)],
)
def test_spanning_edges_yield_same_components_as_all_pairs(
    spark, radius, cell_variants
):
    fingerprints = generate_fingerprint_chains()
    edges = find_spanning_edges(
        create_fingerprint_df(spark, fingerprints), radius, cell_variants
    ).collect()
    pairs_within_radius = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]
    assert reference_component_labels(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    ) == reference_component_labels(fingerprints, pairs_within_radius)


def test_dense_cluster_is_partitioned_into_small_cells(spark):
    cluster_df = create_fingerprint_df(spark, [number << 46 for number in range(1024)])
    cells_df = partition_into_cells(cluster_df, reach=1, cell_variants=2_000)
    primary_cells_df = cells_df.filter(
        "cell = shiftrightunsigned(fingerprint, 64 - depth)"
    )
    assert primary_cells_df.count() == 1024
    assert (
        max(
            row["count"]
            for row in primary_cells_df.groupBy("depth", "cell").count().collect()
        )
        <= 4
    )


def test_rejects_radius_with_too_many_variants(spark):
    with pytest.raises(ValueError, match="radius"):
        find_spanning_edges(create_fingerprint_df(spark, [1]), 7)


@pytest.mark.parametrize("conditions", [{}, LARGE_DATA_CONF])
def test_near_duplicate_groups_match_reference(spark, conditions):
    edited_texts = [
        prose(seed, 600 + 2 * extra) for seed in range(3) for extra in range(12)
    ]
    texts = [*EDGE_CASE_TEXTS, *edited_texts, *[prose(0, 600).upper()] * 20]
    fingerprints = [reference_fingerprint(text) for text in texts]
    doc_ids = range(len(texts))
    expected = reference_component_labels(
        doc_ids,
        [
            (a, b)
            for a, b in combinations(doc_ids, 2)
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
        ],
    )
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[component_id]) > 3
        for doc_id, component_id in enumerate(expected)
    )

    with settings(spark, conditions):
        rows = collect_sorted(near_duplicate_groups(create_documents_df(spark, texts)))
    assert [(row.fingerprint % 2**64, row.component_id) for row in rows] == list(
        zip(fingerprints, expected, strict=True)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    first, second, third, fourth = (prose(seed, 2000) for seed in range(4))
    rows = [
        (5, first, "kept"),
        (5, first, "repeated"),
        (7, f"{first} appended", "near copy"),
        (None, first, "copy without an id"),
        (None, second, "kept"),
        (None, third, "kept"),
        (7, fourth, "kept"),
        (8, None, "kept"),
        (9, "", "as empty"),
    ]
    deduplicated_df = drop_near_duplicates(
        literal_table(spark, rows, "doc_id bigint, text string, digest string")
    )
    assert rows_of(deduplicated_df, "doc_id", "digest") == [
        (None, "kept"),
        (None, "kept"),
        (5, "kept"),
        (7, "kept"),
        (8, "kept"),
    ]
