import numpy as np
import pytest

from hashmark.operators.ridge import fit_ridge
from hashmark.runtime import literal_table
from tests.support.disturb import LARGE_DATA_CONF, recorded_shuffles, settings

SCHEMA = "observation long, weight long, target double, features array<long>"


def test_coefficients_solve_normal_equations(spark):
    rng = np.random.default_rng(5)
    design = rng.random((60, 12)) < 0.3
    weights = rng.integers(1, 9, 60)
    targets = rng.normal(size=60)
    design[:, 0] = True
    features = [np.flatnonzero(row).tolist() for row in design]
    observations = literal_table(
        spark, zip(range(60), weights, targets, features, strict=True), SCHEMA
    )

    weighted = design.T * weights
    expected = np.linalg.solve(weighted @ design + 20 * np.eye(12), weighted @ targets)
    coefficients = dict(fit_ridge(observations, penalty=20, tolerance=1e-7).collect())
    assert coefficients == pytest.approx(dict(enumerate(expected)), abs=1e-6)


def test_multi_block_observations_are_shuffled_once_across_iterations(spark):
    rng = np.random.default_rng(6)
    design = rng.random((6000, 3)) < 0.5
    targets = rng.normal(size=6000)
    rows = [
        (index, 1, targets[index], np.flatnonzero(row).tolist())
        for index, row in enumerate(design)
    ]
    with settings(spark, LARGE_DATA_CONF), recorded_shuffles() as shuffles:
        coefficients = dict(
            fit_ridge(
                literal_table(spark, rows, SCHEMA), penalty=20, tolerance=1e-7
            ).collect()
        )

    expected = np.linalg.solve(
        design.T @ design.astype(float) + 20 * np.eye(3), design.T @ targets
    )
    assert coefficients == pytest.approx(dict(enumerate(expected)), abs=1e-6)
    assert sum("observation" in columns for columns in shuffles) == 1


def test_empty_input_returns_no_coefficients(spark):
    assert fit_ridge(
        literal_table(spark, [], SCHEMA), penalty=1, tolerance=1e-3
    ).isEmpty()


def test_rejects_zero_penalty(spark):
    with pytest.raises(ValueError, match="penalty"):
        fit_ridge(literal_table(spark, [], SCHEMA), penalty=0, tolerance=1e-3)
