"""Analyze how staff and bed allocation align with high-acuity demand by department and shift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    try_divide,
    weekday,
    when,
)

from wardflow.analytics.resources import SHIFTS
from wardflow.functions.dates import utc_date, utc_hour
from wardflow.functions.tallies import total
from wardflow.operators.cleaning import stay_days
from wardflow.operators.tracking import join_visit_times

SHIFT_KEY = ("department", "day_type", "shift")
UNTRACKED = "untracked"


def day_type(day: Column) -> Column:
    return when(weekday(day) < 5, "weekday").when(isnotnull(day), "weekend")


def _share_of_total(value: Column) -> Column:
    """Return each row's share of the hospital total. A global window is cheap at seven rows per department."""
    return try_divide(value, F.sum(value).over(Window.partitionBy()))


def compute_staffing_alignment(
    gold: DataFrame,
    visits: DataFrame,
    roster: DataFrame | None = None,
    margin: float = 0.1,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Compare each shift's share of high-acuity arrivals with its share of staff hours.

    ``roster`` provides ``staff_hours`` per ``department``, ``day_type`` (weekday, weekend) and ``shift``
    (night, day, evening). If it is omitted, staffing is assumed to be proportional to arrivals, the
    usual planning heuristic. ``staffing_basis`` records which basis was used.

    ``acuity_per_staff`` is the ratio of the two shares. A shift is ``understaffed`` or ``overstaffed``
    if the ratio differs from 1 by more than ``margin`` and the gap exceeds ``z_threshold`` binomial
    standard errors. ``acuity_per_bed`` is the same ratio for the department's bed days: above 1, the
    department needs more than its share of high-dependency beds.

    Encounters with no arrival time are grouped into one ``untracked`` row per department. That row has no
    staffing metrics but includes bed days, so ``arrivals`` and ``bed_days`` reconcile with ``gold``.
    """
    is_high_acuity = col("is_high_acuity")
    arrival_hour = utc_hour("arrived_at")
    shift_demand = (
        join_visit_times(gold, visits)
        .groupBy(
            "department",
            coalesce(day_type(utc_date("arrived_at")), lit(UNTRACKED)).alias(
                "day_type"
            ),
            coalesce(
                get(lit(list(SHIFTS)), (arrival_hour / 8).cast("int")), lit(UNTRACKED)
            ).alias("shift"),
        )
        .agg(
            count("*").alias("arrivals"),
            total(is_high_acuity).alias("high_acuity_arrivals"),
            total(stay_days()).alias("bed_days"),
            total(stay_days() * is_high_acuity).alias("high_acuity_bed_days"),
        )
    )
    if roster is None:
        shift_staffing = shift_demand.withColumn("staff_hours", col("arrivals"))
    else:
        roster_hours = roster.groupBy(*SHIFT_KEY).agg(
            F.sum("staff_hours").alias("staff_hours")
        )
        shift_staffing = shift_demand.join(
            roster_hours, list(SHIFT_KEY), "full"
        ).fillna(0)

    is_tracked = col("shift") != UNTRACKED
    high_acuity_arrivals = when(is_tracked, col("high_acuity_arrivals"))
    shift_shares = shift_staffing.withColumns(
        {
            "staff_share": _share_of_total(when(is_tracked, col("staff_hours"))),
            "high_acuity_share": _share_of_total(high_acuity_arrivals),
            "all_high_acuity": F.sum(high_acuity_arrivals).over(Window.partitionBy()),
            "bed_share": _share_of_total(col("bed_days")),
            "high_acuity_bed_share": _share_of_total(col("high_acuity_bed_days")),
        }
    )
    gap = expr("high_acuity_share - staff_share")
    std_error = expr(
        "sqrt(try_divide(staff_share * (1 - staff_share), all_high_acuity))"
    )
    max_gap = greatest(margin * col("staff_share"), z_threshold * std_error)
    verdict = (
        when(gap > max_gap, "understaffed")
        .when(gap < -max_gap, "overstaffed")
        .when(is_tracked, "aligned")
    )
    department_window = Window.partitionBy("department")
    bed_shares = [
        F.sum(name).over(department_window)
        for name in ("high_acuity_bed_share", "bed_share")
    ]
    return shift_shares.select(
        *SHIFT_KEY,
        "arrivals",
        "high_acuity_arrivals",
        lit("assumed_from_arrivals" if roster is None else "roster").alias(
            "staffing_basis"
        ),
        "staff_share",
        "high_acuity_share",
        try_divide("high_acuity_share", "staff_share").alias("acuity_per_staff"),
        try_divide(gap, std_error).alias("z_score"),
        verdict.alias("verdict"),
        "bed_days",
        "high_acuity_bed_days",
        try_divide(*bed_shares).alias("acuity_per_bed"),
    )
