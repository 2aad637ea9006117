"""Profile the raw play history: numeric column statistics and approximate cardinalities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get, lit

from hashmark.functions.expressions import to_aliased_columns, quoted
from hashmark.functions.numeric import is_finite
from hashmark.plans.model import open_feeds
from hashmark.plans.players import ROLES
from hashmark.runtime import literal_table
from hashmark.sources.feeds import PBP

PROFILE_METRICS = {
    "null_count": "sum(if(value IS NULL, copies, 0))",
    "non_finite_count": "sum(if(NOT finite, copies, 0))",
    "distinct_count": "count_if(finite)",
    "fractional_count": "sum(if(finite AND value != rint(value), copies, 0))",
    "min_value": "min(value) FILTER (WHERE finite)",
    "max_value": "max(value) FILTER (WHERE finite)",
}
NARROWEST_TYPE = """
    CASE WHEN distinct_count = 0 OR fractional_count + non_finite_count > 0 THEN 'double'
         WHEN min_value >= 0 AND max_value <= 1 THEN 'tinyint'
         WHEN min_value >= -pow(2, 31) AND max_value < pow(2, 31) THEN 'int'
         WHEN min_value >= -pow(2, 63) AND max_value < pow(2, 63) THEN 'bigint'
         ELSE 'double' END"""
# 2 ** 14 buckets per sketch give a standard error of 0.8 percent.
SKETCH_BITS = 14


def profile_doubles(df: DataFrame) -> DataFrame:
    """Compute exact counts, the range and the narrowest safe type of every double column in one scan.

    Value counts are pre-aggregated before the shuffle, and all metrics are derived from those counts.
    """
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    values_sql = (
        f"CAST(array({', '.join(map(quoted, double_columns))}) AS array<double>)"
    )
    value_counts = (
        df.selectExpr(f"posexplode({values_sql}) AS (position, value)")
        .groupBy("position", "value")
        .count()
    )
    seed_rows = [(position, None, 0) for position in range(len(double_columns))]
    histogram = literal_table(
        df.sparkSession, seed_rows, "position int, value double, copies long"
    ).union(value_counts)
    profile = (
        histogram.withColumn("finite", is_finite("value"))
        .groupBy("position")
        .agg(*to_aliased_columns(PROFILE_METRICS))
    )
    column_name = get(lit(double_columns).cast("array<string>"), "position").alias(
        "column_name"
    )
    return profile.select(
        column_name, *PROFILE_METRICS, expr(NARROWEST_TYPE).alias("suggested_type")
    )


def estimate_cardinalities(raw_plays: DataFrame) -> DataFrame:
    """Estimate distinct games, plays and players per ``scope``: each season, plus ``all``.

    HyperLogLog sketches are built once per season and merged for the overall estimates.
    """

    def build_sketch_sql(*columns: str) -> str:
        not_null_sql = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        return f"hll_sketch_agg(xxhash64({', '.join(columns)}), {SKETCH_BITS}) FILTER (WHERE {not_null_sql})"

    passers, rushers, receivers = (build_sketch_sql(role.player) for role in ROLES)
    sketches = {
        "games": build_sketch_sql("game_id"),
        "plays": build_sketch_sql("game_id", "play_id"),
        "players": f"hll_union({passers}, hll_union({rushers}, {receivers}))",
    }
    season_sketches = raw_plays.groupBy("season").agg(
        *to_aliased_columns({"row_count": "count(*)", **sketches})
    )
    scope_sketches = season_sketches.selectExpr(
        "explode(array(string(season), 'all')) AS scope", "row_count", *sketches
    )
    seed_df = literal_table(
        raw_plays.sparkSession, [("all", 0)], "scope string, row_count long"
    )
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in sketches
    }
    by_scope = scope_sketches.unionByName(seed_df, allowMissingColumns=True).groupBy(
        "scope"
    )
    return by_scope.agg(
        *to_aliased_columns({"row_count": "sum(row_count)", **estimates})
    )


def column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Report the value range and narrowest safe type of each double column in the play feed."""
    return profile_doubles(open_feeds(spark, location)(PBP.name))


def bronze_cardinalities(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the number of distinct games, plays and players in the snapshot history."""
    return estimate_cardinalities(open_feeds(spark, location)(PBP.name))
