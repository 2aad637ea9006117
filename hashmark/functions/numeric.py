"""Numeric predicates and aggregates."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when


def is_finite(column: str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(column) < math.inf


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Return the weighted mean of a group, excluding the weights of rows with a null value."""
    effective_weight = when(col(value_col).isNotNull(), col(weight_col))
    return try_divide(F.sum(col(value_col) * col(weight_col)), F.sum(effective_weight))
