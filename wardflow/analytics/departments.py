"""Department rankings, scorecards, rolling demand and the dashboard cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    desc,
    desc_nulls_last,
    explode,
    expr,
    grouping_id,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    month,
    quarter,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    year,
)

from wardflow.config import STANDARD_RULES, Period, Rules
from wardflow.functions.dates import month_start
from wardflow.functions.frames import cumulative_frame, full_partition_frame
from wardflow.functions.tallies import weighted_mean, weighted_percentile
from wardflow.operators.calendar import date_sequence, sum_with_zero_fill
from wardflow.operators.cleaning import filter_period, stay_days
from wardflow.operators.fences import add_pushdown_barrier
from wardflow.operators.joins import lookup_join
from wardflow.operators.readmissions import SPAN_DATE_COLUMNS, flag_readmissions

CUBE_DIMENSIONS = (
    "encounter_quarter",
    "department",
    "encounter_type",
    "severity_level",
)


def rank_departments(gold: DataFrame) -> DataFrame:
    """Rank departments by encounter volume and by mean length of stay, breaking ties by ascending name."""
    department_stats = gold.groupBy("department").agg(
        count("*").alias("encounters"),
        count(stay_days()).alias("stays"),
        avg(stay_days()).alias("mean_los"),
    )
    volume_window = Window.orderBy(desc("encounters"), "department")
    los_window = Window.orderBy(desc_nulls_last("mean_los"), "department")
    return department_stats.select(
        "department",
        "encounters",
        (
            col("encounters")
            / F.sum("encounters").over(full_partition_frame(volume_window))
        ).alias("volume_share"),
        row_number().over(volume_window).alias("volume_rank"),
        "stays",
        "mean_los",
        when(col("stays") > 0, row_number().over(los_window)).alias("los_rank"),
    )


def rank_monthly_diagnoses(
    gold: DataFrame, k: int = STANDARD_RULES.top_diagnoses
) -> DataFrame:
    """Return the top ``k`` diagnoses per department and month, with their share of encounters."""
    rank_window = Window.partitionBy("department", "month_start").orderBy(
        desc("encounters"), "primary_diagnosis"
    )
    return (
        gold.groupBy(
            "department",
            month_start("encounter_date").alias("month_start"),
            "primary_diagnosis",
        )
        .agg(count("*").alias("encounters"))
        .select(
            "department",
            "month_start",
            row_number().over(rank_window).alias("diagnosis_rank"),
            "primary_diagnosis",
            "encounters",
            (
                col("encounters")
                / F.sum("encounters").over(full_partition_frame(rank_window))
            ).alias("share"),
        )
        .filter(col("diagnosis_rank") <= k)
    )


def build_monthly_scorecard(
    gold: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute volume, admission, acuity, length-of-stay and readmission metrics per department and month.

    Also includes the month-over-month change in volume.
    """
    keys = ["department", "month_start"]
    encounters = add_pushdown_barrier(
        gold, ["is_admitted", *SPAN_DATE_COLUMNS]
    ).withColumn("month_start", month_start("encounter_date"))
    monthly_metrics = (
        encounters.groupBy(
            *keys, "is_admitted", "is_high_acuity", stay_days().alias("days")
        )
        .count()
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("encounters"),
            weighted_mean("is_admitted").alias("admission_rate"),
            weighted_mean("is_high_acuity").alias("high_acuity_share"),
            weighted_mean("days").alias("mean_los"),
            weighted_percentile("days", 0.5).alias("median_los"),
        )
    )
    readmission_rates = (
        flag_readmissions(encounters, rules)
        .groupBy(*keys)
        .agg(avg("is_30d_readmission").alias("readmission_rate"))
    )

    month_index = year("month_start") * 12 + month("month_start")
    prev_month_window = (
        Window.partitionBy("department").orderBy(month_index).rangeBetween(-1, -1)
    )
    volume_change = col("encounters") - coalesce(
        F.sum("encounters").over(prev_month_window), lit(0)
    )
    has_prev_month = col("month_start") > lit(rules.period.start)
    return lookup_join(monthly_metrics, readmission_rates, keys).withColumn(
        "encounters_change", when(has_prev_month, volume_change)
    )


def build_dashboard_cube(gold: DataFrame) -> DataFrame:
    """Aggregate metrics over a cube of quarter, department, type and severity; null marks a rolled-up dimension."""
    enriched = gold.withColumns(
        {"encounter_quarter": quarter("encounter_date"), "days": stay_days()}
    )
    # collect_set ignores duplicates, so without the barrier Spark would rerun the cleaning to count patients.
    encounters = add_pushdown_barrier(enriched, ["patient_id"])
    cube_metrics = (
        encounters.groupBy(*CUBE_DIMENSIONS, "is_admitted", "days")
        .count()
        .cube(*CUBE_DIMENSIONS)
        .agg(
            grouping_id().alias("subtotal"),
            F.sum("count").alias("encounters"),
            weighted_mean("is_admitted").alias("admission_rate"),
            weighted_mean("days").alias("mean_los"),
            weighted_percentile("days", 0.5).alias("median_los"),
        )
    )
    return (
        lookup_join(
            cube_metrics,
            _count_patients_per_cube_cell(encounters),
            ["subtotal", *CUBE_DIMENSIONS],
        )
        .fillna({"patients": 0})
        .select(
            *CUBE_DIMENSIONS,
            "encounters",
            "patients",
            "admission_rate",
            "mean_los",
            "median_los",
        )
    )


def _count_patients_per_cube_cell(encounters: DataFrame) -> DataFrame:
    """Count exact distinct patients per cube cell, without shuffling or buffering 16 copies of each patient.

    Each patient's finest-grained cells are collected into one array, whose size is bounded by the dimension
    cardinalities rather than the visit count. For each grouping set, the array is masked and sorted so that
    duplicates are adjacent and can be dropped immediately. A task retains only per-cell counts between patients.
    """
    grouping_ids = sequence(lit(0), lit(2 ** len(CUBE_DIMENSIONS) - 1))
    # As in grouping_id, a set bit marks a rolled-up dimension. arrays_zip pads with nulls, masking it in every cell.
    masked_dimensions = [
        expr(f"if(bit_get(subtotal, {bit}) = 1, array(NULL), cells.{name})").alias(name)
        for bit, name in enumerate(reversed(CUBE_DIMENSIONS))
    ]
    # Deduplicate by comparing adjacent cells: array_distinct is quadratic on structs, and placeholder
    # patient IDs have many cells.
    adjacent_pairs = arrays_zip(
        col("cells").alias("cell"),
        F.slice("cells", 2, size("cells")).alias("next_cell"),
    )
    return (
        encounters.groupBy("patient_id")
        .agg(collect_set(struct(*CUBE_DIMENSIONS)).alias("cells"))
        .withColumn("subtotal", explode(grouping_ids))
        .select(
            "patient_id",
            "subtotal",
            sort_array(arrays_zip(*masked_dimensions)).alias("cells"),
        )
        .select("patient_id", "subtotal", inline(adjacent_pairs))
        .filter("cell IS DISTINCT FROM next_cell")
        .select("patient_id", "subtotal", "cell.*")
        .groupBy("subtotal", *CUBE_DIMENSIONS)
        .agg(count("patient_id").alias("patients"))
    )


def rolling_demand(
    silver: DataFrame, period: Period = STANDARD_RULES.period
) -> DataFrame:
    """Compute daily encounters, their rolling 7-day sum and exact 28-day distinct patients per department.

    A visit counts its patient for 28 days or until their next visit, whichever comes first. Each visit
    emits +1 at the start of that interval and -1 at the end, so a running sum gives the distinct count.
    """
    encounter_window_days, patient_window_days = 7, 28
    encounter_date = col("encounter_date")
    affects_period = encounter_date.between(
        date_sub(lit(period.start), patient_window_days - 1), lit(period.last_day)
    )
    visits = silver.groupBy(
        "department", "patient_id", when(affects_period, encounter_date).alias("day")
    ).count()

    next_visit_date = lead("day").over(
        Window.partitionBy("department", "patient_id").orderBy("day")
    )
    deltas_expr = """stack(2,
        day, count, counted,
        if(day IS NULL, NULL, until), 0L, -counted
    ) AS (report_date, encounters, patient_change)"""
    deltas = visits.withColumns(
        {
            "until": least(date_add("day", patient_window_days), next_visit_date),
            "counted": isnotnull("patient_id").cast("int"),
        }
    ).selectExpr("department", deltas_expr)

    date_spine = date_sequence(period, lead_in=patient_window_days - 1)
    department_window = Window.partitionBy("department").orderBy("report_date")
    daily = sum_with_zero_fill(
        deltas,
        ["department"],
        "report_date",
        date_spine,
        ["encounters", "patient_change"],
    ).select(
        "department",
        "report_date",
        "encounters",
        F.sum("encounters")
        .over(department_window.rowsBetween(1 - encounter_window_days, 0))
        .alias("encounters_7d"),
        F.sum("patient_change")
        .over(cumulative_frame(department_window))
        .alias("patients_28d"),
    )
    return filter_period(daily, "report_date", period)
