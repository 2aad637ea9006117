"""EPA distributions estimated with mergeable quantile sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from hashmark.functions.numeric import is_finite
from hashmark.plans.model import open_model
from hashmark.plans.star import filter_scrimmage_plays

PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def compute_epa_quantiles(fact_play: DataFrame) -> DataFrame:
    """Compute EPA percentiles for dropbacks and designed runs by ``scope`` (a season or ``all``)."""
    plays = filter_scrimmage_plays(fact_play).filter(is_finite("epa"))
    scoped_plays = plays.selectExpr(
        "explode(array(string(season), 'all')) AS scope",
        "if(pass = 1, 'dropback', 'run') AS play_kind",
        "epa",
    )
    estimates = percentile_approx(
        "epa", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    ).alias("estimates")
    quantiles = scoped_plays.groupBy("scope", "play_kind").agg(
        count("*").alias("plays"), estimates
    )
    percentile_columns = {
        name: col("estimates")[index] for index, name in enumerate(PERCENTILES)
    }
    return quantiles.withColumns(percentile_columns).drop("estimates")


def epa_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Return approximate EPA percentiles per season and across all seasons."""
    return compute_epa_quantiles(open_model(spark, location).fact_play)
