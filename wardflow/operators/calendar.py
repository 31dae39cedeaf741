"""Gap filling for time series, so reports have a row for every day or hour even when there are no events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    date_add,
    isnotnull,
    lit,
    posexplode,
    row_number,
    transform,
    when,
)

from wardflow.config import Period
from wardflow.functions.tallies import total


def date_sequence(period: Period, lead_in: int = 0) -> Column:
    """Return an array of the dates in ``period``, preceded by the ``lead_in`` days before it."""
    repeated_start = array_repeat(lit(period.start), period.days + lead_in)
    return transform(
        repeated_start, lambda start, index: date_add(start, index - lead_in)
    )


def sum_with_zero_fill(
    df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    all_steps: Column,
    measures: Sequence[str],
) -> DataFrame:
    """Sum ``measures`` by ``keys`` and ``step_col``, zero-filling any of ``all_steps`` missing from a group.

    A row with a null step only ensures that its group appears. After aggregation, the first row of
    each group is exploded into the zero rows, so ``df`` is scanned once and no join is needed.
    """
    sums_df = df.groupBy(*keys, step_col).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    is_first = row_number().over(Window.partitionBy(*keys).orderBy(step_col)) == 1
    steps_to_explode = when(
        col("_first"), concat(array(step_col), all_steps)
    ).otherwise(array(step_col))
    return (
        sums_df.withColumn("_first", is_first)
        .select(
            *keys, *measures, posexplode(steps_to_explode).alias("_index", step_col)
        )
        .filter(isnotnull(step_col))
        .groupBy(*keys, step_col)
        .agg(
            *[
                total(when(col("_index") == 0, col(name))).alias(name)
                for name in measures
            ]
        )
    )
