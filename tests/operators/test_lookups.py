import pytest

from hashmark.operators.lookups import lookup, translate, with_group_totals
from hashmark.runtime import literal_table
from tests.support.compare import rows_of
from tests.support.disturb import LARGE_DATA_CONF, get_final_plan, settings

ID_COLUMNS = {"home": "home_id", "away": "away_id"}


@pytest.fixture
def teams(spark):
    return literal_table(spark, [("A", 1), ("B", 2), (None, 9)], "abbr string, id int")


def test_null_safe_join_is_opt_in(spark, teams):
    df = literal_table(spark, [("A",), ("a",), (None,)], "abbr string")
    assert rows_of(lookup(df, teams, ["abbr"])) == [(None, None), ("A", 1), ("a", None)]
    assert rows_of(lookup(df, teams, ["abbr"], nulls_match=True)) == [
        (None, 9),
        ("A", 1),
        ("a", None),
    ]


@pytest.mark.parametrize(
    "conditions", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_translate_preserves_rows_and_unused_joins_are_pruned(spark, teams, conditions):
    games = literal_table(
        spark,
        [("A", "B"), ("A", "B"), ("B", None), ("X", "A")],
        "home string, away string",
    )
    with settings(spark, conditions):
        translated = translate(games, teams, "abbr", "id", ID_COLUMNS)
        assert rows_of(translated) == [
            ("A", "B", 1, 2),
            ("A", "B", 1, 2),
            ("B", None, 2, None),
            ("X", "A", None, 1),
        ]
        assert "Join" not in get_final_plan(translated.select("home"))


def test_small_group_totals_are_broadcast_despite_large_size_estimate(spark):
    df = spark.range(9000).selectExpr("nullif(id % 3, 0) AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        with_totals = with_group_totals(df, ["key"], {"size": "count(*)"})
        assert "hashpartitioning" not in get_final_plan(with_totals)
        assert rows_of(with_totals.distinct()) == [(None, 3000), (1, 3000), (2, 3000)]


def test_skew_join_applies_when_lookup_is_grouped_by_join_key(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "xxhash64(id) AS load"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with settings(spark, LARGE_DATA_CONF | skew_join_conf):
        assert "skew=true" in get_final_plan(
            lookup(df, df.groupBy("key").count(), ["key"])
        )
