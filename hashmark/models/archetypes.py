"""Receiver archetypes from k-means clustering on target depth, catch rate, target share and yards after the catch."""

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from hashmark.functions.expressions import to_aliased_columns, quoted
from hashmark.plans.model import open_model
from hashmark.plans.star import REGULAR_SEASON
from hashmark.runtime import map_concurrently, materialize_measured

log = logging.getLogger(__name__)

NUM_ARCHETYPES = 5
MIN_TARGETS = 10
ARCHETYPE_FEATURES = {
    "average_depth_of_target": "average_depth_of_target",
    "catch_rate": "catch_rate",
    "target_share": "target_share",
    "yac_per_target": "try_divide(receiving_yards_after_catch, targets)",
}
# K-means only finds a local optimum, so keep the best of several initializations.
SEEDS = range(4)
MAX_ITERATIONS = 100


def assign_clusters(
    rows: DataFrame, features: Sequence[str], num_clusters: int, output_col: str
) -> DataFrame:
    """Add a zero-based k-means cluster id, using Euclidean distance on standardized features."""
    stat_exprs = {
        name: f"struct(avg({quoted(name)}) AS mean, stddev_pop({quoted(name)}) AS spread)"
        for name in features
    }
    rows, stats = materialize_measured(rows, stat_exprs)
    if stats[features[0]].mean is None:
        return rows.withColumn(output_col, lit(0))
    scaled = [
        (col(quoted(name)) - stats[name].mean) / (stats[name].spread or 1.0)
        for name in features
    ]
    features_df = rows.withColumn("features", array_to_vector(array(*scaled)))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=0.01,
            predictionCol=output_col,
        ).fit(features_df)

    best_model = min(
        map_concurrently(rows.sparkSession, fit, SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    if best_model.summary.numIter >= MAX_ITERATIONS:
        log.warning("k-means had not converged after %d iterations", MAX_ITERATIONS)
    return best_model.transform(features_df).drop("features")


def cluster_receivers(
    player_seasons: DataFrame, least_targets: int = MIN_TARGETS
) -> DataFrame:
    """Return unscaled features and ``archetype`` per player and regular season with at least ``least_targets``."""
    receivers = player_seasons.filter(REGULAR_SEASON).filter(
        col("targets") >= least_targets
    )
    features_df = receivers.select(
        "season", "player_id", *to_aliased_columns(ARCHETYPE_FEATURES)
    ).dropna()
    return assign_clusters(
        features_df, list(ARCHETYPE_FEATURES), NUM_ARCHETYPES, "archetype"
    )


def receiver_archetypes(
    spark: SparkSession, location: str, least_targets: int = MIN_TARGETS
) -> DataFrame:
    """Cluster receiver seasons into five archetypes."""
    return cluster_receivers(open_model(spark, location).player_seasons, least_targets)
