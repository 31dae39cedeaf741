"""Short-term forecast of daily encounters per department."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from wardflow.functions.columns import flag
from wardflow.operators.calendar import sum_with_zero_fill

_SEASONAL_LAG_DAYS = 52 * 7
_RECENT_WINDOW_DAYS = 4 * 7

# Shrinkage prior: last year's seasonal change gets half weight when based on this many encounters.
_SEASON_PRIOR = 1000


def forecast_demand(silver_df: DataFrame, origin: date, horizon: int = 28) -> DataFrame:
    """Return forecasts and actuals for ``horizon`` days from ``origin``, forecasting from earlier rows only.

    The forecast is the hospital's average weekly volume over the last four weeks, times the seasonal
    change over the same weeks last year, times the department and weekday's share of volume over the
    past year. Pooling volume and seasonality keeps small departments from overfitting to noise.
    """
    if not 0 < horizon <= _SEASONAL_LAG_DAYS:
        raise ValueError(f"the horizon must be 1 to {_SEASONAL_LAG_DAYS} days")
    day = col("day")
    date_ranges = {
        "actual": day.between(0, horizon - 1),
        "known": day < 0,
        "past_year": day.between(-_SEASONAL_LAG_DAYS, -1),
        "recent": day.between(-_RECENT_WINDOW_DAYS, -1),
        "ahead_last_year": day.between(
            -_SEASONAL_LAG_DAYS, horizon - _SEASONAL_LAG_DAYS - 1
        ),
        "recent_last_year": day.between(
            -_SEASONAL_LAG_DAYS - _RECENT_WINDOW_DAYS, -_SEASONAL_LAG_DAYS - 1
        ),
        "lead_in_last_year": day.between(
            -_SEASONAL_LAG_DAYS - 2 * _RECENT_WINDOW_DAYS,
            -_SEASONAL_LAG_DAYS - _RECENT_WINDOW_DAYS - 1,
        ),
    }
    # Map each historical row to the first forecast day that falls on the same weekday.
    flagged_df = silver_df.withColumn(
        "day", datediff("encounter_date", lit(origin))
    ).select(
        "department",
        when(day < 0, pmod(day, lit(7))).when(day < horizon, day).alias("step"),
        *[flag(in_range).alias(name) for name, in_range in date_ranges.items()],
    )
    dense_df = sum_with_zero_fill(
        flagged_df,
        ["department"],
        "step",
        sequence(lit(0), lit(horizon - 1)),
        list(date_ranges),
    )

    def sum_over(name: str, *keys: Column | str) -> Column:
        return F.sum(name).over(Window.partitionBy(*keys))

    baseline = sum_over("recent_last_year")
    following = sum_over("ahead_last_year") * _RECENT_WINDOW_DAYS / horizon
    seasonality = when(
        sum_over("lead_in_last_year") > 0,
        (following + _SEASON_PRIOR) / (baseline + _SEASON_PRIOR),
    ).otherwise(1.0)
    share = try_divide(
        sum_over("past_year", "department", col("step") % 7), sum_over("past_year")
    )
    forecast = coalesce(
        sum_over("recent") * 7 / _RECENT_WINDOW_DAYS * seasonality * share, lit(0.0)
    )
    return (
        dense_df.withColumns(
            {"forecast": forecast, "known": sum_over("known", "department")}
        )
        .filter((col("known") > 0) & (col("step") < horizon))
        .select(
            "department",
            date_add(lit(origin), "step").alias("forecast_date"),
            "actual",
            "forecast",
        )
    )
