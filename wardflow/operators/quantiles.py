"""Exact percentiles for columns with too many distinct values to fit in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, isnotnull, shiftright, when

from wardflow.operators.ordering import add_running_total

_BLOCK_BITS = 14


def exact_percentiles(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
) -> DataFrame:
    """Compute interpolated percentiles of the integer column ``value_col``; one row per group with a non-null value.

    Each row of ``value_counts`` represents ``count`` equal values. Spark's built-in ``percentile`` holds
    all distinct values of a group in one task's memory, which works for durations in days but not in seconds.
    This function ranks values block by block and keeps only the two on either side of each target position.
    """
    non_null_counts = value_counts.filter(isnotnull(value_col))
    ranked = add_running_total(
        non_null_counts,
        keys,
        shiftright(value_col, _BLOCK_BITS),
        [value_col],
        "up_to",
        "values",
        weight="count",
    )

    def value_at(index: Column) -> Column:
        return F.max(
            when(
                (expr("up_to - count") <= index) & (index < col("up_to")),
                col(value_col),
            )
        )

    def percentile(fraction: float) -> Column:
        position = (col("values") - 1) * fraction
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return ranked.groupBy(*keys).agg(
        *[percentile(fraction).alias(name) for name, fraction in percentiles.items()]
    )
