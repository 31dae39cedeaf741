"""Readmission detection, based on the gap between a patient's previous discharge and next admission.

A single placeholder patient ID can account for a third of all stays, so these operators avoid sending
all of a patient's rows to one task. A patient's stays with the same admission and discharge dates form
a *span*. Only the first stay in a span needs the previous span; the others follow a stay with identical
dates. The per-patient window therefore sees one row per span, so its size is bounded by the date range
rather than the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lag, lead, when, xxhash64

from wardflow.config import STANDARD_RULES, Rules
from wardflow.functions.columns import flag
from wardflow.operators.cleaning import is_stay
from wardflow.operators.ordering import flag_first
from wardflow.schemas import SILVER_COLUMNS

SPAN_DATE_COLUMNS = ("admission_date", "discharge_date")
SPAN_KEY = ("patient_id", *SPAN_DATE_COLUMNS)

# Sort order for stays within a span.
TIE_BREAKERS = tuple(name for name in SILVER_COLUMNS if name not in SPAN_KEY)


def is_readmission(gap_days: Column, rules: Rules = STANDARD_RULES) -> Column:
    """Return 1 if the gap is within the readmission window, otherwise 0 (including a first stay's null gap)."""
    return flag(
        gap_days.between(rules.readmission_min_days, rules.readmission_max_days)
    )


def count_stay_gaps(gold: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Group the stays in ``gold`` into spans and apply :func:`count_span_gaps`."""
    return count_span_gaps(
        gold.filter(is_stay()).groupBy(*by, *SPAN_KEY).agg(count("*").alias("stays")),
        by,
    )


def count_span_gaps(spans: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each span's ``stays`` by ``gap_days``; patient histories do not cross ``by`` groups.

    Each span produces one row for its first stay and one, with ``is_repeat`` set, for any remaining stays.
    """
    patient_window = Window.partitionBy(*by, "patient_id").orderBy(*SPAN_DATE_COLUMNS)
    stack_gaps_sql = """stack(2,
        false, 1L, datediff(admission_date, previous_discharge),
        true, stays - 1, datediff(admission_date, discharge_date)
    ) AS (is_repeat, count, gap_days)"""
    return (
        spans.withColumn(
            "previous_discharge", lag("discharge_date").over(patient_window)
        )
        .selectExpr(*by, *SPAN_KEY, stack_gaps_sql)
        .filter("count > 0")
    )


def aggregate_readmissions(
    gold: DataFrame, rules: Rules = STANDARD_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``stays`` by readmission flag. The counts are additive across disjoint sets of patients."""
    readmission_flag = is_readmission(col("gap_days"), rules).alias("is_readmission")
    return (
        count_stay_gaps(gold, by)
        .groupBy(*by, readmission_flag)
        .agg(F.sum("count").alias("stays"))
    )


def _add_adjacent_stay_date(
    gold: DataFrame, date_col: str, out: str, following: bool
) -> DataFrame:
    """Return the stays with ``date_col`` from the patient's previous stay, or from the next if ``following``."""
    tie_breakers = [name for name in TIE_BREAKERS if name in gold.columns]
    stays = flag_first(
        gold.filter(is_stay()), SPAN_KEY, tie_breakers, "_at_edge", from_end=following
    )
    # Only the boundary stay of each span needs the window result, so salt the others to avoid skew.
    salt = when(~col("_at_edge"), xxhash64(*SPAN_DATE_COLUMNS, *tie_breakers))
    patient_window = Window.partitionBy("patient_id", salt).orderBy(*SPAN_DATE_COLUMNS)
    adjacent_span_date = (lead if following else lag)(date_col).over(patient_window)
    return stays.withColumn(
        out, when(col("_at_edge"), adjacent_span_date).otherwise(col(date_col))
    ).drop("_at_edge")


def flag_readmissions(gold: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return the stays with the patient's previous discharge date, the gap in days and the readmission flag.

    Overlapping stays have a negative gap. Stays with a null patient ID are treated as one patient.
    """
    return (
        _add_adjacent_stay_date(
            gold, "discharge_date", "prev_discharge_date", following=False
        )
        .withColumn("gap_days", datediff("admission_date", "prev_discharge_date"))
        .withColumn("is_30d_readmission", is_readmission(col("gap_days"), rules))
    )


def flag_stays_followed_by_readmission(
    gold: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the stays with ``is_followed`` set where the patient's next stay is a readmission."""
    stays = _add_adjacent_stay_date(
        gold, "admission_date", "next_admission_date", following=True
    )
    return stays.withColumn(
        "is_followed",
        is_readmission(datediff("next_admission_date", "discharge_date"), rules),
    )
