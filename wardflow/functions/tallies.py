"""Weighted aggregates over frequency tables, where each row represents ``weight`` identical rows.

Lengths of stay and gaps are whole days, so reports pre-aggregate to a row count per value. Cardinality is
then bounded by the date range rather than the data volume, which makes exact medians and percentiles cheap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    percentile,
    try_divide,
    when,
)

from wardflow.functions.columns import ColumnOrName, as_column


def total(value: ColumnOrName) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def weighted_count(value: ColumnOrName, weight: str = "count") -> Column:
    """Return the weighted count of rows with a non-null ``value``."""
    return total(when(isnotnull(value), col(weight)))


def weighted_sum(value: ColumnOrName, weight: str = "count") -> Column:
    return total(as_column(value) * col(weight))


def weighted_mean(value: ColumnOrName, weight: str = "count") -> Column:
    """Return the weighted mean of the non-null values, or null if there are none."""
    return try_divide(weighted_sum(value, weight), weighted_count(value, weight))


def weighted_percentile(
    value: ColumnOrName, quantile: float, weight: str = "count"
) -> Column:
    """Return the exact, linearly interpolated percentile of the non-null values, or null if there are none."""
    return percentile(value, quantile, col(weight))
