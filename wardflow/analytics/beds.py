"""Interval analysis of hospital stays: bed census, overlapping stays and continuous spells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    expr,
    greatest,
    isnotnull,
    lit,
    when,
)

from wardflow.config import STANDARD_RULES, Period
from wardflow.functions.frames import preceding_rows_frame, cumulative_frame
from wardflow.operators.calendar import date_sequence, sum_with_zero_fill
from wardflow.operators.cleaning import filter_period, is_stay
from wardflow.operators.joins import lookup_join
from wardflow.operators.readmissions import SPAN_KEY
from wardflow.session import materialize


def filter_patient_stays(encounters_df: DataFrame) -> DataFrame:
    """Return the stays with a non-null ``patient_id``."""
    return encounters_df.filter(is_stay() & isnotnull("patient_id"))


def compute_bed_census(
    silver_df: DataFrame, period: Period = STANDARD_RULES.period
) -> DataFrame:
    """Compute admissions, discharges and overnight bed occupancy per department and day of ``period``.

    Each stay produces two events (admission and discharge) regardless of its length. Events before the
    period are clamped to the day before it starts, providing the opening balance for the running sum.
    """
    day_before_period = date_sub(lit(period.start), 1)
    events_df = (
        silver_df.filter(is_stay())
        .selectExpr(
            "department",
            "stack(2, admission_date, 1, 0, discharge_date, 0, 1) AS (day, admissions, discharges)",
        )
        .withColumn(
            "census_date",
            when(col("day") < lit(period.end), greatest("day", day_before_period)),
        )
    )
    daily_df = sum_with_zero_fill(
        events_df,
        ["department"],
        "census_date",
        date_sequence(period),
        ["admissions", "discharges"],
    )
    cumulative_window = cumulative_frame(
        Window.partitionBy("department").orderBy("census_date")
    )
    occupancy_df = daily_df.withColumn(
        "occupied_beds", F.sum(expr("admissions - discharges")).over(cumulative_window)
    )
    return filter_period(occupancy_df, "census_date", period)


def overlapping_stays(silver_df: DataFrame) -> DataFrame:
    """Return the stays that overlap other stays of the same patient, with the number of overlaps.

    Uses a sweep line to avoid a pairwise self-join. A stay's overlap count is the number of other stays
    admitted before its discharge, minus those already discharged at its admission. Both are running
    counts over the patient's timeline.
    """
    stays_df = materialize(
        filter_patient_stays(silver_df).select("encounter_id", *SPAN_KEY)
    )
    # `turn` orders events within a day: discharges first, then same-day stays, then admissions.
    endpoints_expr = """if(admission_date = discharge_date,
        array((admission_date AS day, 1 AS turn, count AS begun, count AS ended)),
        array((admission_date AS day, 2 AS turn, count AS begun, 0L AS ended),
              (discharge_date AS day, 0 AS turn, 0L AS begun, count AS ended)))"""
    preceding_window = preceding_rows_frame(
        Window.partitionBy("patient_id").orderBy("day", "turn")
    )
    prior_admissions, prior_discharges = (
        coalesce(F.sum(col_name).over(preceding_window), lit(0))
        for col_name in ("begun", "ended")
    )
    overlap_delta = (
        when(col("turn") == 0, prior_admissions - 1)
        .when(col("turn") == 1, prior_admissions - prior_discharges)
        .otherwise(-prior_discharges)
    )
    overlaps_df = (
        stays_df.groupBy(*SPAN_KEY)
        .count()
        .selectExpr(*SPAN_KEY, f"inline({endpoints_expr})")
        .withColumn("part", overlap_delta)
        .groupBy(*SPAN_KEY)
        .agg(F.sum("part").alias("overlap_count"))
        .filter("overlap_count > 0")
    )
    return lookup_join(stays_df, overlaps_df, SPAN_KEY, "inner")


def continuous_spells(silver_df: DataFrame) -> DataFrame:
    """Merge each patient's stays into continuous hospital spells wherever they share a calendar day."""
    admissions_df = (
        filter_patient_stays(silver_df)
        .groupBy("patient_id", "admission_date", "department")
        .agg(F.max("discharge_date").alias("discharge_date"), count("*").alias("stays"))
    )
    patient_window = Window.partitionBy("patient_id").orderBy(
        "admission_date", "department"
    )
    continues_spell = col("admission_date") <= F.max("discharge_date").over(
        preceding_rows_frame(patient_window)
    )
    return (
        admissions_df.withColumn(
            "opens_on", when(continues_spell, None).otherwise(col("admission_date"))
        )
        .withColumn(
            "spell_start", F.max("opens_on").over(cumulative_frame(patient_window))
        )
        .groupBy("patient_id", "spell_start")
        .agg(
            F.max("discharge_date").alias("spell_end"),
            datediff(F.max("discharge_date"), "spell_start").alias("spell_days"),
            F.sum("stays").alias("stays"),
            count_distinct("department").alias("departments"),
        )
    )
