"""Distributed ridge regression on binary features, for coefficient vectors too large for one machine.

The normal equations are solved by conjugate gradients with a diagonal preconditioner, using the
Chronopoulos and Gear (1989) variant, which computes all inner products in a single reduction. Vectors are
stored as columns of a DataFrame with one row per feature, so each iteration is a single query that
returns only three scalars to the driver.

Observations that share features are packed into blocks, which are not reshuffled between iterations. Each
iteration sends and receives one value per distinct feature in a block, regardless of the observation count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    col,
    expr,
    inline,
    monotonically_increasing_id,
)

from hashmark.functions.expressions import (
    with_column_exprs,
    to_aliased_columns,
    sum_exprs,
)
from hashmark.operators.lookups import lookup
from hashmark.runtime import RollingCopy, materialize_measured, shuffle_partitions

MAX_ITERATIONS = 500
OBSERVATIONS_PER_BLOCK = 2500
BLOCKS_PER_TASK = 100
CONVERGENCE_METRICS = {
    "size": "sum(residual * step)",
    "curvature": "sum(step_image * step)",
    "worst": "coalesce(max(abs(step)), 0)",
}


def fit_ridge(observations: DataFrame, penalty: float, tolerance: float) -> DataFrame:
    """Fit a weighted ridge regression and return the coefficient (``effect``) of each ``feature``.

    Minimises the weighted squared error plus ``penalty`` times the sum of squared coefficients. Each input row
    has a unique ``observation`` id, a ``weight``, a ``target`` and a numeric or string array of its active
    ``features``. The fit converges when no feature's gradient exceeds ``tolerance * (feature weight + penalty)``.
    """
    return fit_ridge_with_weights(observations, penalty, tolerance).drop("weight")


def fit_ridge_with_weights(
    observations: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Fit like ``fit_ridge``, and also return the total observation ``weight`` of each feature."""
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    blocks, metrics = materialize_measured(
        _build_blocks(observations), {"blocks": "count(*)"}
    )
    num_partitions = min(
        metrics["blocks"] // BLOCKS_PER_TASK + 1,
        shuffle_partitions(blocks.sparkSession),
    )
    matrix = (
        blocks.drop("weight", "residual")
        .repartition(num_partitions, "block")
        .sortWithinPartitions("block")
    )
    matrix.persist(StorageLevel.DISK_ONLY)
    try:
        return _solve(
            _sum_by_feature(blocks, "weight", "residual"),
            matrix,
            num_partitions,
            penalty,
            tolerance,
        )
    finally:
        matrix.unpersist()


def _solve(
    totals: DataFrame,
    matrix: DataFrame,
    num_partitions: int,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    checkpoint = RollingCopy(matrix.sparkSession)
    state, _ = checkpoint.store(
        with_column_exprs(totals, {"diagonal": f"weight + {penalty}D"})
    )
    state = with_column_exprs(
        state, dict.fromkeys(["effect", "direction", "direction_image"], "0D")
    )
    rho, curvature = None, 0.0
    for _ in range(MAX_ITERATIONS):
        state, metrics = checkpoint.store(
            _with_step(state, matrix, num_partitions, penalty), CONVERGENCE_METRICS
        )
        if metrics["worst"] <= tolerance:
            return state.select("feature", "weight", "effect")
        beta = metrics["size"] / rho if rho else 0.0
        rho = metrics["size"]
        curvature = metrics["curvature"] - beta**2 * curvature
        state = _update_solver_state(state, beta, rho / curvature)
    raise RuntimeError(f"the ridge fit did not converge in {MAX_ITERATIONS} iterations")


def _build_blocks(observations: DataFrame) -> DataFrame:
    """Build one row per ``block``, with its distinct ``features`` and their total ``weight`` and initial ``residual``.

    A block's observations are stored in a sparse format: their ``weights``, their feature counts (``sizes``)
    and their concatenated indices into the block's ``features`` array (``slots``).
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, OBSERVATIONS_PER_BLOCK):
                feature_lists, *numeric_columns = batch.slice(
                    start, OBSERVATIONS_PER_BLOCK
                ).columns
                weights, targets = (
                    column.fill_null(0).to_numpy() for column in numeric_columns
                )
                encoded = feature_lists.flatten().dictionary_encode(
                    null_encoding="encode"
                )
                sizes, slots = (
                    feature_lists.value_lengths().fill_null(0).to_numpy(),
                    encoded.indices.to_numpy(),
                )
                if len(slots):
                    totals = (
                        np.bincount(slots, values.repeat(sizes))
                        for values in (weights, weights * targets)
                    )
                    feature_arrays = [encoded.dictionary, *map(pa.array, totals)]
                    columns = [
                        pa.ListArray.from_arrays([0, len(values)], values)
                        for values in feature_arrays
                    ]
                    columns += [
                        pa.array([values.tobytes()])
                        for values in (weights, sizes, slots)
                    ]
                    yield pa.record_batch(
                        columns,
                        ["features", "weight", "residual", "weights", "sizes", "slots"],
                    )

    schema = f"""
        features {dict(observations.dtypes)["features"]}, weight array<double>, residual array<double>,
        weights binary, sizes binary, slots binary"""
    keyed_df = observations.withColumn("_least", array_min("features"))
    sorted_df = keyed_df.repartitionByRange(
        "_least", "observation"
    ).sortWithinPartitions("_least")
    packed_df = sorted_df.selectExpr(
        "features", "double(weight)", "double(target)"
    ).mapInArrow(pack_blocks, schema)
    return packed_df.withColumn("block", monotonically_increasing_id())


def _sum_by_feature(blocks: DataFrame, *value_columns: str) -> DataFrame:
    """Sum ``value_columns`` by feature. Each is an array aligned with the block's ``features``."""
    exploded_df = blocks.select(inline(arrays_zip("features", *value_columns))).toDF(
        "feature", *value_columns
    )
    return exploded_df.groupBy("feature").agg(
        *to_aliased_columns(sum_exprs(value_columns))
    )


def _with_step(
    state: DataFrame, matrix: DataFrame, num_partitions: int, penalty: float
) -> DataFrame:
    """Add ``step``, the preconditioned residual, and ``step_image``, its product with the normal matrix."""

    def multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            products = []
            for steps, *packed in zip(*batch.columns[1:], strict=True):
                weights, sizes, slots = map(
                    np.frombuffer,
                    (part.as_buffer() for part in packed),
                    ("f8", "i4", "i4"),
                )
                row_indices = np.arange(len(sizes)).repeat(sizes)
                fitted = np.bincount(
                    row_indices, steps.values.to_numpy()[slots], len(sizes)
                )
                products.append(np.bincount(slots, (weights * fitted)[row_indices]))
            yield pa.record_batch(
                [batch["features"], pa.array(products, pa.list_(pa.float64()))],
                ["features", "pull"],
            )

    state = with_column_exprs(state, {"step": "residual / diagonal"})
    entries = lookup(
        matrix.selectExpr("block", "posexplode(features) AS (slot, feature)"),
        state,
        ["feature"],
    )
    by_block = entries.repartition(num_partitions, "block").groupBy("block")
    block_steps = by_block.agg(
        expr("sort_array(collect_list(struct(slot, step))).step AS steps")
    )
    joined_df = (
        matrix.hint("merge")
        .join(block_steps, "block")
        .select("features", "steps", "weights", "sizes", "slots")
    )
    products_df = joined_df.mapInArrow(
        multiply_blocks,
        f"features {dict(matrix.dtypes)['features']}, pull array<double>",
    )
    totals = _sum_by_feature(products_df, "pull")
    return with_column_exprs(
        lookup(totals, state, ["feature"]), {"step_image": f"pull + {penalty}D * step"}
    ).drop("pull")


def _update_solver_state(state: DataFrame, beta: float, alpha: float) -> DataFrame:
    """Update the search direction using ``beta``, then the coefficients and residuals using step size ``alpha``."""
    direction = col("step") + beta * col("direction")
    direction_image = col("step_image") + beta * col("direction_image")
    updates = {
        "effect": col("effect") + alpha * direction,
        "residual": col("residual") - alpha * direction_image,
    }
    return state.withColumns(
        {"direction": direction, "direction_image": direction_image, **updates}
    )
