"""Readmission analytics, emergency-to-admission conversion and emergency reattendances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    desc,
    expr,
    isnotnull,
    lead,
    least,
    lit,
    product,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from wardflow.analytics.beds import filter_patient_stays
from wardflow.analytics.patients import with_age
from wardflow.config import STANDARD_RULES, Period, Rules
from wardflow.functions.columns import flag
from wardflow.functions.frames import (
    preceding_rows_frame,
    cumulative_frame,
    full_partition_frame,
)
from wardflow.functions.tallies import weighted_count, weighted_sum
from wardflow.operators.calendar import sum_with_zero_fill
from wardflow.operators.cleaning import filter_period, is_stay
from wardflow.operators.fences import add_pushdown_barrier
from wardflow.operators.joins import lookup_join
from wardflow.operators.ordering import flag_first
from wardflow.operators.readmissions import (
    SPAN_KEY,
    SPAN_DATE_COLUMNS,
    TIE_BREAKERS,
    flag_stays_followed_by_readmission,
    is_readmission,
    count_stay_gaps,
    aggregate_readmissions,
)
from wardflow.operators.tracking import join_visit_times
from wardflow.session import materialize


def age_band(age: Column) -> Column:
    bands = (
        when(age < 18, "0-17")
        .when(age < 65, "18-64")
        .when(age < 80, "65-79")
        .when(age >= 80, "80+")
    )
    return bands.otherwise("unknown")


def compute_readmission_segments(
    gold: DataFrame,
    patient_register: DataFrame,
    visits: DataFrame,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Compute the share of stays followed by a readmission, by age band, diagnosis and discharge destination."""
    stays = join_visit_times(
        with_age(flag_stays_followed_by_readmission(gold, rules), patient_register),
        visits,
    )
    band = age_band(col("age_years")).alias("age_band")
    return stays.groupBy(band, "primary_diagnosis", "discharge_destination").agg(
        count("*").alias("stays"),
        F.sum("is_followed").alias("followed_stays"),
        avg("is_followed").alias("followed_rate"),
    )


def flag_readmissions_over_full_history(
    silver: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Flag the period's readmissions using the patient's latest discharge on or before admission, from any year."""
    stays = materialize(filter_patient_stays(silver))
    patient_days = (
        stays.selectExpr(
            "patient_id",
            """stack(2,
                admission_date, false, false,
                discharge_date, true, admission_date < discharge_date
            ) AS (day, discharge, overnight_discharge)""",
        )
        .groupBy("patient_id", "day")
        .agg(
            bool_or("discharge").alias("discharge"),
            bool_or("overnight_discharge").alias("overnight_discharge"),
        )
    )
    preceding_window = preceding_rows_frame(
        Window.partitionBy("patient_id").orderBy("day")
    )
    discharge_lookup = patient_days.withColumn(
        "discharged_before",
        F.max(when(col("discharge"), col("day"))).over(preceding_window),
    )

    # A discharge on the admission day counts as a prior discharge. For the day's first same-day stay,
    # only an overnight stay's discharge counts, since no other stay can have ended before it.
    is_same_day = expr("admission_date = discharge_date")
    flagged_stays = flag_first(
        stays.filter(is_same_day), SPAN_KEY, TIE_BREAKERS, "opens_day"
    ).unionByName(stays.filter(~is_same_day).withColumn("opens_day", lit(False)))
    last_discharge_date = expr(
        "if(if(opens_day, overnight_discharge, discharge), admission_date, discharged_before)"
    )
    period_stays = filter_period(flagged_stays, period=rules.period).withColumn(
        "day", col("admission_date")
    )
    return (
        lookup_join(period_stays, discharge_lookup, ["patient_id", "day"])
        .select(
            "encounter_id", *SPAN_KEY, last_discharge_date.alias("last_discharge_date")
        )
        .withColumn("gap_days", datediff("admission_date", "last_discharge_date"))
        .withColumn("is_30d_readmission", is_readmission(col("gap_days"), rules))
    )


def sweep_readmission_windows(gold: DataFrame, max_window_days: int = 90) -> DataFrame:
    """Compute the readmission rate for every readmission window from 0 to ``max_window_days`` days."""
    # Stays with a null or out-of-range gap go in an overflow bucket so they still count in the denominator.
    gap_bucket = when(
        col("gap_days").between(0, max_window_days), col("gap_days")
    ).otherwise(max_window_days + 1)
    empty_buckets = gold.sparkSession.range(
        max_window_days + 1, numPartitions=1
    ).selectExpr("int(id) AS max_days", "0L AS count")
    bucket_window = Window.orderBy("max_days")
    return (
        count_stay_gaps(gold)
        .select(gap_bucket.alias("max_days"), "count")
        .unionByName(empty_buckets)
        .groupBy("max_days")
        .agg(F.sum("count").alias("count"))
        .select(
            "max_days",
            F.sum("count").over(full_partition_frame(bucket_window)).alias("stays"),
            F.sum("count").over(cumulative_frame(bucket_window)).alias("readmissions"),
        )
        .filter(col("max_days") <= max_window_days)
        .withColumn("readmission_rate", try_divide("readmissions", "stays"))
    )


def compute_readmission_rate_by_identity(
    gold: DataFrame, master_ids: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute the readmission rate under three definitions of patient identity.

    ``as_recorded`` is the published rate, which treats unrelated people who share a placeholder or null
    ID as one patient. ``registered`` keeps only IDs found in the patient register.
    ``merged`` also combines the histories of IDs that share a master ID.
    """
    identities_expr = """stack(3,
        'as_recorded', patient_id, true,
        'registered', patient_id, master_patient_id IS NOT NULL,
        'merged', master_patient_id, master_patient_id IS NOT NULL
    ) AS (basis, patient_id, counts)"""
    stays = lookup_join(gold.filter(is_stay()), master_ids, ["patient_id"]).selectExpr(
        *SPAN_DATE_COLUMNS, "is_admitted", identities_expr
    )
    return (
        aggregate_readmissions(stays.filter("counts"), rules, by=["basis"])
        .groupBy("basis")
        .agg(
            F.sum("stays").alias("stays"),
            weighted_sum("is_readmission", "stays").alias("readmissions"),
        )
        .withColumn("readmission_rate", expr("readmissions / stays"))
    )


def readmission_chains(gold: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Find chains of consecutive stays in which every stay after the first is a readmission."""
    history_window = cumulative_frame(
        Window.partitionBy("patient_id").orderBy(*SPAN_DATE_COLUMNS, "is_repeat")
    )
    is_chain_start = 1 - is_readmission(col("gap_days"), rules)
    # Among stays with identical dates that are not readmissions, only the last can start a chain.
    chain_stay_count = when(is_chain_start == 1, 1).otherwise(col("count"))
    return (
        count_stay_gaps(gold.filter("patient_id IS NOT NULL"))
        .withColumns(
            {
                "run": F.sum(is_chain_start).over(history_window),
                "members": chain_stay_count,
            }
        )
        .groupBy("patient_id", "run")
        .agg(
            F.min("admission_date").alias("first_admission"),
            F.max(struct(*SPAN_DATE_COLUMNS))["discharge_date"].alias("last_discharge"),
            F.sum("members").alias("stays"),
            weighted_sum(datediff("discharge_date", "admission_date"), "members").alias(
                "bed_days"
            ),
        )
        .filter("stays > 1")
        .withColumn(
            "chain_no",
            row_number().over(Window.partitionBy("patient_id").orderBy("run")),
        )
        .select(
            "patient_id",
            "chain_no",
            "first_admission",
            "last_discharge",
            "stays",
            "bed_days",
        )
    )


def find_changed_alerts(gaps: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return the new values for each patient and admission date whose readmission count or minimum gap changed.

    ``gaps`` holds both the current (``is_current``) and previous histories. A retracted alert has zero readmissions.
    """

    def aggregate_alert(condition: Column) -> Column:
        gap_days = when(condition, col("gap_days"))
        return struct(
            weighted_count(gap_days).alias("readmissions"),
            F.min(gap_days).alias("min_gap_days"),
        )

    return (
        gaps.filter(is_readmission(col("gap_days"), rules) == 1)
        .groupBy("patient_id", "admission_date")
        .agg(
            aggregate_alert(col("is_current")).alias("now"),
            aggregate_alert(~col("is_current")).alias("earlier"),
        )
        .filter("now != earlier")
        .select("patient_id", "admission_date", "now.*")
    )


def time_to_readmission(
    gold: DataFrame, period: Period = STANDARD_RULES.period, horizon_days: int = 90
) -> DataFrame:
    """Compute Kaplan-Meier curves per diagnosis: the share of discharges not yet followed by a stay, by day.

    Follow-up is censored after ``horizon_days`` or on the last day of ``period``, whichever comes first.
    """
    events = (
        filter_patient_stays(gold)
        .selectExpr(
            "patient_id",
            """stack(2,
                admission_date, true, NULL,
                discharge_date, false, primary_diagnosis
            ) AS (day, is_admission, primary_diagnosis)""",
        )
        .groupBy("patient_id", "day", "is_admission", "primary_diagnosis")
        .count()
    )
    # Sort by day descending with admissions last, so a discharge's frame includes only strictly later admissions.
    lookahead_window = cumulative_frame(
        Window.partitionBy("patient_id").orderBy(desc("day"), "is_admission")
    )
    days_to_readmission = datediff(
        F.min(when(col("is_admission"), col("day"))).over(lookahead_window), "day"
    )
    follow_up_days = least(datediff(lit(period.last_day), "day"), lit(horizon_days))
    risk_set_exits = (
        events.withColumns(
            {"to_return": days_to_readmission, "watched": follow_up_days}
        )
        .filter("NOT is_admission AND watched > 0")
        .selectExpr(
            "primary_diagnosis",
            "least(to_return, watched) AS day_no",
            "count AS leaving",
            "if(to_return <= watched, count, 0) AS returned",
        )
    )
    day_spine = sequence(lit(1), lit(horizon_days))
    diagnosis_window = Window.partitionBy("primary_diagnosis")
    conditional_survival = 1 - coalesce(try_divide("returned", "at_risk"), lit(0.0))
    return (
        sum_with_zero_fill(
            risk_set_exits,
            ["primary_diagnosis"],
            "day_no",
            day_spine,
            ["leaving", "returned"],
        )
        .withColumn(
            "at_risk",
            F.sum("leaving").over(
                cumulative_frame(diagnosis_window.orderBy(desc("day_no")))
            ),
        )
        .withColumn(
            "share_not_returned",
            product(conditional_survival).over(
                cumulative_frame(diagnosis_window.orderBy("day_no"))
            ),
        )
        .select(
            "primary_diagnosis", "day_no", "at_risk", "returned", "share_not_returned"
        )
    )


def _filter_emergency_attendances(silver: DataFrame, rules: Rules) -> DataFrame:
    return silver.filter(
        (col("encounter_type") == rules.emergency_type) & isnotnull("patient_id")
    )


def emergency_conversion(silver: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Compute the share of the period's emergency attendances with an admission on the same or next day."""
    stays_and_emergencies = add_pushdown_barrier(
        silver.filter(is_stay() | (col("encounter_type") == rules.emergency_type)),
        silver.columns,
    )
    conversion_dates = (
        filter_patient_stays(stays_and_emergencies)
        .selectExpr(
            "patient_id",
            "explode(array(admission_date, date_sub(admission_date, 1))) AS encounter_date",
        )
        .distinct()
        .withColumn("admitted", lit(True))
    )
    attendances = filter_period(
        _filter_emergency_attendances(stays_and_emergencies, rules), period=rules.period
    )
    return (
        lookup_join(
            attendances,
            filter_period(conversion_dates, period=rules.period),
            ["patient_id", "encounter_date"],
        )
        .groupBy("department", "primary_diagnosis")
        .agg(count("*").alias("attendances"), count("admitted").alias("converted"))
        .withColumn("conversion_rate", expr("converted / attendances"))
    )


def find_emergency_reattendances(
    silver: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the period's emergency attendances with the patient's next emergency date and a 7-day reattendance flag.

    Attendances on the same day do not count as reattendances.
    """
    attendances = materialize(
        _filter_emergency_attendances(silver, rules).select(
            "encounter_id", "patient_id", "encounter_date"
        )
    )
    next_emergency_date = lead("encounter_date").over(
        Window.partitionBy("patient_id").orderBy("encounter_date")
    )
    attendance_dates = (
        attendances.drop("encounter_id")
        .distinct()
        .withColumn("next_emergency_date", next_emergency_date)
    )
    return (
        lookup_join(
            filter_period(attendances, period=rules.period),
            attendance_dates,
            ["patient_id", "encounter_date"],
        )
        .withColumn("days_to_next", datediff("next_emergency_date", "encounter_date"))
        .withColumn("reattended_7d", flag("days_to_next <= 7"))
    )
