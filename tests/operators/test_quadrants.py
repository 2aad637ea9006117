import math

import pytest

from hashmark.operators.quadrants import Axes, Labels, assign_quadrants
from hashmark.runtime import literal_table
from tests.support.compare import rows_of, collect_values

SCHEMA = "name string, season int, x double, y double, plays int"


def test_inverted_axis_flips_quadrants_but_not_values(spark):
    df = literal_table(spark, [("a", 1, 1.0, -1.0, 0), ("b", 1, -1.0, 1.0, 0)], SCHEMA)
    points = assign_quadrants(
        df, Axes("x", "y", Labels(top_right="best"), invert_y=True)
    ).points
    assert rows_of(points, "name", "y", "quadrant") == [
        ("a", -1.0, "best"),
        ("b", 1.0, "bottom_left"),
    ]


def test_points_at_mean_are_top_right_despite_rounding_error(spark):
    df = literal_table(spark, [(name, 1, 0.1, 0.1, 0) for name in "abc"], SCHEMA)
    assert (
        collect_values(
            assign_quadrants(df, Axes("x", "y", invert_x=True)).points, "quadrant"
        )
        == ["top_right"] * 3
    )


def test_invalid_coordinates_are_excluded_from_means_and_draw_order(spark):
    valid_rows = [
        ("a", 1, 1.0, 0.0, None),
        ("b", 1, 2.0, 0.0, 9),
        ("c", 1, 6.0, 0.0, 9),
        ("d", None, 7.0, 0.0, 1),
    ]
    invalid_rows = [
        ("e", 1, 100.0, None, 0),
        ("f", 1, math.nan, 1.0, 0),
        ("g", 1, 1.0, math.inf, 0),
    ]
    df = literal_table(spark, valid_rows + invalid_rows, SCHEMA)
    result = assign_quadrants(
        df, Axes("x", "y"), by=["season"], volume="plays", ties=["name"]
    )
    expected = [("a", 3.0, 3), ("b", 3.0, 1), ("c", 3.0, 2), ("d", 7.0, 1)]
    assert rows_of(result.points, "name", "mean_x", "draw_order") == expected
    assert collect_values(result.skipped, "name") == ["e", "f", "g"]


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(ValueError, match="missing columns: speed, carries"):
        assign_quadrants(
            literal_table(spark, [], SCHEMA), Axes("x", "speed"), volume="carries"
        )


def test_quadrants_can_be_reassigned_and_written(spark, tmp_path):
    df = literal_table(spark, [("a", 1, 1.0, -4.0, 5), ("b", 1, 3.0, 2.0, 1)], SCHEMA)
    first = assign_quadrants(df, Axes("x", "y"), by=["season"], volume="plays").points
    second = assign_quadrants(
        first, Axes("y", "plays"), by=["season"], volume="x"
    ).points
    second.write.parquet(str(tmp_path / "again"))
    assert second.columns == first.columns
    assert rows_of(second, "mean_x", "quadrant", "draw_order") == [
        (-1.0, "bottom_right", 2),
        (-1.0, "top_left", 1),
    ]
