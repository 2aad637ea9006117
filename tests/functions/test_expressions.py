import math

from hashmark.functions.expressions import (
    all_true,
    with_column_exprs,
    contains_identifier,
    to_aliased_columns,
    ratio_exprs,
)
from hashmark.functions.numeric import is_finite, weighted_mean
from hashmark.runtime import literal_table
from tests.support.compare import rows_of, collect_values


def test_ratio_is_null_for_zero_or_null_denominator(spark):
    df = literal_table(spark, [(1, 4), (1, 0), (1, None)], "made int, tried int")
    assert collect_values(
        df.select(to_aliased_columns(ratio_exprs({"rate": ("made", "tried")}))), "rate"
    ) == [None, None, 0.25]


def test_all_true_treats_null_as_false(spark):
    df = literal_table(spark, [(1,), (5,), (None,)], "down int")
    actual = rows_of(
        df, "down", all_true(["down > 0", "down < 5 OR down > 9"]), all_true([])
    )
    assert actual == [(None, False, True), (1, True, True), (5, False, True)]


def test_with_column_exprs_preserves_column_order_and_uses_original_values(spark):
    df = literal_table(spark, [(1, 2)], "a int, `odd.name` int")
    result_df = with_column_exprs(df, {"b": "a + 1", "a": "a * 10"})
    assert result_df.first().asDict() == {"a": 10, "odd.name": 2, "b": 2}
    assert result_df.columns == ["a", "odd.name", "b"]


def test_contains_identifier_matches_whole_words_only():
    assert contains_identifier("select * from DIM_TEAM t", "dim_team")
    assert not contains_identifier(
        "select * from silver_plays_quarantine", "silver_plays"
    )


def test_is_finite_excludes_nan_and_infinity(spark):
    df = literal_table(
        spark,
        [(value,) for value in (-1e308, math.nan, math.inf, -math.inf, None)],
        "x double",
    )
    assert collect_values(df.filter(is_finite("x")), "x") == [-1e308]


def test_weighted_mean_ignores_null_values(spark):
    df = literal_table(
        spark, [(1.0, 1), (4.0, 2), (None, 100)], "speed double, plays int"
    )
    assert df.agg(weighted_mean("speed", "plays")).first()[0] == 3.0
