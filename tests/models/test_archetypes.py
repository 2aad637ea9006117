import numpy as np

from hashmark.models import archetypes
from hashmark.models.archetypes import (
    ARCHETYPE_FEATURES,
    NUM_ARCHETYPES,
    assign_clusters,
    receiver_archetypes,
)
from hashmark.runtime import literal_table
from tests.support.compare import rows_of
from tests.support.league import DATA_DIR


def test_clusters_are_compact_and_rows_are_assigned_to_nearest_centroid(spark):
    receivers_pdf = receiver_archetypes(spark, str(DATA_DIR / "sf0.01")).toPandas()
    features = receivers_pdf[list(ARCHETYPE_FEATURES)].to_numpy()
    labels = receivers_pdf.archetype.to_numpy()
    assert set(labels) == set(range(NUM_ARCHETYPES))

    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled[labels == label].mean(axis=0) for label in range(NUM_ARCHETYPES)]
    )
    nearest_labels = ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest_labels == labels) >= 0.97
    assert ((scaled - centroids[labels]) ** 2).sum() <= (scaled**2).sum() / 2


def test_handles_constant_feature_and_fewer_points_than_clusters(spark):
    df = literal_table(
        spark, [(1.0, 5.0), (1.0, 5.0), (9.0, 5.0)], "depth double, constant double"
    )
    (_, first_label), (_, duplicate_label), (_, other_label) = rows_of(
        assign_clusters(df, ["depth", "constant"], 5, "style"), "depth", "style"
    )
    assert first_label == duplicate_label != other_label


def test_empty_input_returns_expected_columns(spark):
    assert assign_clusters(
        literal_table(spark, [], "depth double"), ["depth"], 5, "style"
    ).columns == ["depth", "style"]


def test_logs_non_convergence_at_max_iterations(spark, monkeypatch, caplog):
    monkeypatch.setattr(archetypes, "MAX_ITERATIONS", 1)
    assign_clusters(
        spark.range(50).selectExpr("sqrt(id) AS depth"), ["depth"], 3, "style"
    )
    assert "had not converged" in caplog.text
