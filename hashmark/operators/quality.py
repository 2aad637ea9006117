"""Count violations of named data quality rules. A rule passes only when it is true; null is a violation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from hashmark.functions.expressions import to_aliased_columns


def count_violations(
    df: DataFrame, rules: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rows_checked`` and ``violations`` per group and ``rule_name`` in a single scan."""
    count_exprs = to_aliased_columns(
        {
            name: f"count_if(({condition}) IS NOT TRUE)"
            for name, condition in rules.items()
        }
    )
    totals = df.groupBy(*by).agg(count("*").alias("rows_checked"), *count_exprs)
    by_rule = totals.unpivot([*by, "rows_checked"], None, "rule_name", "violations")
    return by_rule.select(*by, "rule_name", "rows_checked", "violations")
