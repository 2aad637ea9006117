"""Link 64-bit fingerprints within a small Hamming distance, using meet-in-the-middle ball hashing.

Two fingerprints are within a given radius if and only if their Hamming balls of half that radius intersect. Each
fingerprint therefore emits all its variants within half the radius, and those that emit the same variant collide.

At radius 3, a ball has 2,081 variants, too many to shuffle individually. Variants are instead partitioned by their
leading bits, called a *cell*: one row represents all of a fingerprint's variants in a cell, and the receiving task
enumerates them. An oversized cell is split on additional bits until it fits in a task, so a dense cluster of
near-duplicates is distributed across tasks without dropping any variants.
"""

import math
from functools import cache, reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, shiftrightunsigned

from hashmark.llm.tasks import prepare_executors
from hashmark.operators.lookups import lookup
from hashmark.runtime import materialize, materialize_measured, shuffle_partitions

BITS = 64
MAX_RADIUS = 6
# Maximum number of variants that a task enumerates per cell, and the number of prefix bits added by each split.
MAX_CELL_VARIANTS = 1 << 24
SPLIT_BITS = 8
PROBE_VARIANTS = 1 << 18


def find_spanning_edges(
    fingerprints_df: DataFrame, radius: int, cell_variants: int = MAX_CELL_VARIANTS
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within Hamming distance ``radius``.

    ``fingerprints_df`` must be materialized, with distinct values in its bigint column ``fingerprint``. Each cell
    emits at most one edge per fingerprint, however densely they are connected.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"ball hashing takes a radius from 0 to {MAX_RADIUS}, not {radius}"
        )
    prepare_executors(fingerprints_df.sparkSession)

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        fingerprints = np.sort(cell["fingerprint"].to_numpy())
        prefix = cell["cell"][0].as_py() % (1 << BITS)
        depth = cell["depth"][0].as_py()
        roots = _cluster_collisions(
            fingerprints.view(np.uint64), prefix, BITS - depth, radius
        )
        non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
        return pa.table(
            {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
        )

    cells_df = partition_into_cells(
        fingerprints_df, radius - radius // 2, cell_variants
    )
    return cells_df.groupBy("depth", "cell").applyInArrow(
        find_cell_edges, "a bigint, b bigint"
    )


def partition_into_cells(
    fingerprints_df: DataFrame, reach: int, cell_variants: int
) -> DataFrame:
    """Assign each ``fingerprint`` to every ``cell`` (a ``depth``-bit prefix) within Hamming distance ``reach``."""
    # Size the initial cells to be a quarter full, so that only real clusters need splitting.
    target_cells = (
        4 * fingerprints_df.count() * _hamming_ball_size(BITS, reach) // cell_variants
    )
    prev_depth, depth = 0, min(BITS, max(SPLIT_BITS, target_cells.bit_length()))
    pending_df = fingerprints_df.selectExpr("fingerprint", "fingerprint AS variant")
    completed_dfs = []
    while True:
        masks = ", ".join(
            f"{mask}L"
            for mask in (
                _hamming_ball_masks(depth - prev_depth, reach) << BITS - depth
            ).view(np.int64)
        )
        # Repartition before the explode, since the small input size understates the work per task.
        repartitioned_df = pending_df.repartition(
            shuffle_partitions(pending_df.sparkSession), "variant"
        )
        variants_df = repartitioned_df.selectExpr(
            "fingerprint", "variant", f"explode(array({masks})) AS mask"
        )
        variants_df = variants_df.selectExpr("fingerprint", "variant ^ mask AS variant")
        distance = expr("bit_count(fingerprint ^ variant)")
        cell = shiftrightunsigned("variant", BITS - depth)
        cells_df = variants_df.where(distance <= reach).withColumns(
            {"depth": lit(depth), "cell": cell}
        )

        num_variants = get(
            lit(
                [
                    _hamming_ball_size(BITS - depth, reach - flips)
                    for flips in range(reach + 1)
                ]
            ),
            distance,
        )
        cell_sizes_df = cells_df.groupBy("cell").agg(F.sum(num_variants).alias("load"))
        oversized_df = cell_sizes_df.where(col("load") > cell_variants).select("cell")
        oversized_df, metrics = materialize_measured(
            oversized_df, {"cells": "count(*)"}
        )
        if not metrics["cells"] or depth == BITS:
            return reduce(DataFrame.unionByName, completed_dfs, cells_df).select(
                "depth", "cell", "fingerprint"
            )
        completed_dfs.append(lookup(cells_df, oversized_df, ["cell"], "left_anti"))
        pending_df = materialize(
            lookup(cells_df, oversized_df, ["cell"], "left_semi").select(
                "fingerprint", "variant"
            )
        )
        prev_depth, depth = depth, min(BITS, depth + SPLIT_BITS)


def _cluster_collisions(
    fingerprints: np.ndarray, prefix: int, suffix_bits: int, radius: int
) -> np.ndarray:
    """Map each fingerprint to the lowest index in its connected component, using collisions within the cell.

    An odd radius splits into an inner radius (rounded down) and an outer radius (rounded up). A fingerprint within
    the inner radius of a variant is within ``radius`` of all others that emit it. The first such fingerprint acts
    as a *hub* and is paired with each of the others, which avoids comparing all pairs.
    """
    prefix_distances = np.bitwise_count(fingerprints >> suffix_bits ^ np.uint64(prefix))
    centres = fingerprints & np.uint64((1 << suffix_bits) - 1) | np.uint64(
        prefix << suffix_bits
    )

    def iter_variants(reach: int):
        for flips in range(reach + 1):
            masks = _hamming_ball_masks(suffix_bits, reach - flips)
            indices = np.flatnonzero(prefix_distances == flips)
            for chunk in np.array_split(
                indices, len(indices) * len(masks) // PROBE_VARIANTS + 1
            ):
                yield np.repeat(chunk, len(masks)), (
                    centres[chunk, None] ^ masks
                ).ravel()

    inner_indices, inner_variants = map(
        np.concatenate, zip(*iter_variants(radius // 2), strict=True)
    )
    unique_variants, first_positions = np.unique(inner_variants, return_index=True)
    variant_index = pd.Index(unique_variants)
    hubs = inner_indices[first_positions]
    roots = np.arange(len(fingerprints))
    for indices, variants in iter_variants(radius - radius // 2):
        matches = variant_index.get_indexer(variants)
        hits = np.flatnonzero(matches >= 0)
        left, right = np.divmod(
            pd.unique(indices[hits] * len(fingerprints) + hubs[matches[hits]]),
            len(fingerprints),
        )
        within_radius = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= radius
        )
        roots = _union_sets(roots, left[within_radius], right[within_radius])
    return roots


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair (union-find); ``roots`` maps every element to the smallest member of its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


@cache
def _hamming_ball_masks(bits: int, reach: int) -> np.ndarray:
    """Return all masks of width ``bits`` with at most ``reach`` bits set."""
    bit_masks = [1 << bit for bit in range(bits)]
    return np.array(
        [
            sum(combo)
            for flips in range(reach + 1)
            for combo in combinations(bit_masks, flips)
        ],
        np.uint64,
    )


def _hamming_ball_size(bits: int, reach: int) -> int:
    return sum(math.comb(bits, flips) for flips in range(reach + 1))
