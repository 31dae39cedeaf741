"""Staffing and bed capacity: roster validation, shift hours and bed availability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    desc,
    greatest,
    isnull,
    lead,
    lit,
    when,
)

from wardflow.config import PLACEHOLDERS, STANDARD_DICTIONARIES, STANDARD_RULES, Rules
from wardflow.functions.dates import parse_date
from wardflow.functions.frames import cumulative_frame
from wardflow.functions.text import standardized, trimmed
from wardflow.operators.calendar import date_sequence, sum_with_zero_fill
from wardflow.operators.cleaning import filter_period
from wardflow.operators.labels import LabelMappings, normalize_department
from wardflow.operators.ordering import first_per_group

# Eight-hour shifts starting at midnight UTC.
SHIFTS = ("night", "day", "evening")
HIGH_CARE_LEVELS = ("high_dependency", "intensive")


def _with_normalized_department(
    df: DataFrame, label_mappings: LabelMappings
) -> DataFrame:
    standardized_df = df.withColumn("department", standardized("department"))
    return normalize_department(standardized_df, label_mappings["department"]).fillna(
        {"department": PLACEHOLDERS["department"]}
    )


def _roster_rejection_reason(rules: Rules) -> Column:
    return (
        when(
            isnull(parse_date(trimmed("shift_date"), rules.date_layout)),
            "unreadable_date",
        )
        .when(~standardized("shift").isin(*SHIFTS).eqNullSafe(True), "unknown_shift")
        .when(~col("staff_hours").between(0, 24).eqNullSafe(True), "impossible_hours")
    )


def find_invalid_roster_entries(
    roster: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the raw roster entries that fail validation, with the first failed check as ``reason``."""
    return roster.withColumn("reason", _roster_rejection_reason(rules)).filter(
        "reason IS NOT NULL"
    )


def aggregate_shift_hours(
    roster: DataFrame,
    label_mappings: LabelMappings = STANDARD_DICTIONARIES,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Aggregate ``duties`` and ``staff_hours`` per department, date and shift.

    Only the latest valid entry per staff member and shift is kept, and zero hours cancel the duty.
    Agency staff have no ``staff_id``, so each of their entries counts as a separate duty.
    """
    valid_entries = roster.filter(isnull(_roster_rejection_reason(rules))).withColumns(
        {
            "shift_date": parse_date(trimmed("shift_date"), rules.date_layout),
            "shift": standardized("shift"),
            "agency_entry": when(isnull("staff_id"), col("entry_id")),
        }
    )
    dedup_keys = ["staff_id", "agency_entry", "shift_date", "shift"]
    return (
        first_per_group(
            _with_normalized_department(valid_entries, label_mappings),
            dedup_keys,
            [desc("entry_id")],
        )
        .filter("staff_hours > 0")
        .groupBy("department", "shift_date", "shift")
        .agg(count("*").alias("duties"), F.sum("staff_hours").alias("staff_hours"))
    )


def compute_bed_availability(
    bed_stock: DataFrame,
    census: DataFrame,
    label_mappings: LabelMappings = STANDARD_DICTIONARIES,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Compare open beds with the occupied beds in ``census``, per department and day of the period.

    Each ``bed_stock`` entry is effective until the bay's next entry, so it emits a positive delta on its start
    date and a negative one on its end date. Deltas before the period are clamped to the day before it starts,
    which provides the opening balance for the running sums.
    """
    lead_in_date = date_sub(lit(rules.period.start), 1)
    period_end = lit(rules.period.end)
    valid_entries = (
        _with_normalized_department(bed_stock, label_mappings)
        .withColumn("since", parse_date(trimmed("effective_date"), rules.date_layout))
        .filter("since IS NOT NULL AND open_beds >= 0")
    )
    # Include department in the deduplication key so that it is still reported when another department's
    # entry supersedes its own for the same bay and day.
    bay_states = first_per_group(
        valid_entries, ["bay_id", "since", "department"], [desc("entry_id")]
    )
    deltas = (
        bay_states.withColumn(
            "until",
            lead("since").over(
                Window.partitionBy("bay_id").orderBy("since", "entry_id")
            ),
        )
        .selectExpr(
            "*",
            "stack(2, since, bigint(open_beds), until, -bigint(open_beds)) AS (day, beds)",
        )
        .select(
            "department",
            when(col("day") < period_end, greatest("day", lead_in_date)).alias(
                "census_date"
            ),
            col("beds").alias("open_beds"),
            when(standardized("care_level").isin(*HIGH_CARE_LEVELS), col("beds")).alias(
                "high_care_beds"
            ),
        )
        .unionByName(
            census.select("department", "census_date", "occupied_beds"),
            allowMissingColumns=True,
        )
    )
    capacity_columns = ("open_beds", "high_care_beds")
    daily = sum_with_zero_fill(
        deltas,
        ["department"],
        "census_date",
        date_sequence(rules.period),
        [*capacity_columns, "occupied_beds"],
    )
    cumulative_window = cumulative_frame(
        Window.partitionBy("department").orderBy("census_date")
    )
    daily = daily.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in capacity_columns}
    )
    return filter_period(daily, "census_date", rules.period).selectExpr(
        "*",
        "open_beds - occupied_beds AS free_beds",
        "try_divide(occupied_beds, open_beds) AS occupancy_rate",
    )
