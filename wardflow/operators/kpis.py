"""The ten operational KPIs, as rows with string columns ``kpi_name``, ``kpi_value`` and ``kpi_key``.

The first nine are derived from one small aggregate of gold, whose size depends only on the number
of labels and the date range; the readmission rate uses a second aggregate. All branches reuse the same
shuffles, so an extract that has not been persisted as gold is still scanned and cleaned only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, lit, row_number

from wardflow.config import STANDARD_RULES, Rules
from wardflow.functions.numbers import format_decimal
from wardflow.functions.tallies import weighted_mean, weighted_percentile, total
from wardflow.operators.cleaning import stay_days
from wardflow.operators.fences import add_pushdown_barrier
from wardflow.operators.joins import union_tables
from wardflow.operators.readmissions import SPAN_DATE_COLUMNS, aggregate_readmissions

KPI_NAMES = tuple(f"kpi_{number}" for number in range(1, 11))
KPI_COLUMNS = ("kpi_name", "kpi_value", "kpi_key")

DAY_DECIMALS = 3
SHARE_DECIMALS = 6

# Aggregate expressions for the scalar KPIs (one value, no key), evaluated over pre-aggregated counts.
_KPI_EXPRESSIONS = {
    "kpi_1": lambda: total("count").cast("string"),
    "kpi_2": lambda: format_decimal(weighted_mean("is_admitted"), SHARE_DECIMALS),
    "kpi_3": lambda: format_decimal(weighted_mean("stay_days"), DAY_DECIMALS),
    "kpi_4": lambda: format_decimal(
        weighted_percentile("stay_days", 0.5), DAY_DECIMALS
    ),
    "kpi_5": lambda: format_decimal(weighted_mean("is_high_acuity"), SHARE_DECIMALS),
    "kpi_6": lambda: format_decimal(weighted_mean("is_emergency"), SHARE_DECIMALS),
    "kpi_10": lambda: format_decimal(
        weighted_mean("is_readmission", "stays"), SHARE_DECIMALS
    ),
}


def _count_by(gold: DataFrame, *columns: str) -> DataFrame:
    return gold.withColumn("stay_days", stay_days()).groupBy(*columns).count()


def aggregate_activity(gold: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count gold rows by the dimensions used in the first nine KPIs. The counts are additive."""
    flag_cols = ("is_admitted", "is_high_acuity", "is_emergency")
    return _count_by(
        gold, *by, "department", "primary_diagnosis", "stay_days", *flag_cols
    )


def _compute_scalar_kpis(
    counts: DataFrame, kpi_names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    wide = counts.groupBy(*by).agg(
        *[_KPI_EXPRESSIONS[name]().alias(name) for name in kpi_names]
    )
    return wide.unpivot(list(by), list(kpi_names), "kpi_name", "kpi_value").selectExpr(
        "*", "string(NULL) AS kpi_key"
    )


def _top_k_kpi_rows(
    scores: DataFrame, kpi_name: str, value: Column, k: int, by: Sequence[str]
) -> DataFrame:
    """Return KPI rows for the top ``k`` keys by ``score``, breaking ties by ascending key."""
    order = [desc("score"), asc("kpi_key")]
    if by:
        rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
        top_k = scores.withColumn("place", rank).filter(col("place") <= k)
    else:
        top_k = scores.orderBy(*order).limit(k)
    return top_k.select(
        *by, lit(kpi_name).alias("kpi_name"), value.alias("kpi_value"), "kpi_key"
    )


def _scores(
    counts: DataFrame, key_col: str, score: Column, by: Sequence[str]
) -> DataFrame:
    return (
        counts.groupBy(*by, col(key_col).alias("kpi_key"))
        .agg(score.alias("score"))
        .filter("score IS NOT NULL")
    )


def _top_los_department(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    mean_los = _scores(counts, "department", weighted_mean("stay_days"), by)
    return _top_k_kpi_rows(
        mean_los, "kpi_7", format_decimal(col("score"), DAY_DECIMALS), 1, by
    )


def _busiest_department(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return (
        _scores(counts, "department", F.sum("count"), by)
        .groupBy(*by)
        .agg(
            lit("kpi_8").alias("kpi_name"),
            format_decimal(F.max("score") / F.sum("score"), SHARE_DECIMALS).alias(
                "kpi_value"
            ),
            expr("min_by(kpi_key, struct(-score, kpi_key)) AS kpi_key"),
        )
        .filter("kpi_value IS NOT NULL")
    )


def _top_diagnoses(counts: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    diagnosis_counts = _scores(counts, "primary_diagnosis", F.sum("count"), by)
    return _top_k_kpi_rows(
        diagnosis_counts, "kpi_9", col("score").cast("string"), k, by
    )


def kpi_total_encounters(gold: DataFrame) -> DataFrame:
    """``kpi_1``: the number of encounters."""
    return _compute_scalar_kpis(_count_by(gold), ["kpi_1"])


def kpi_admission_rate(gold: DataFrame) -> DataFrame:
    """``kpi_2``: the share of encounters that were admissions."""
    return _compute_scalar_kpis(_count_by(gold, "is_admitted"), ["kpi_2"])


def kpi_avg_los(gold: DataFrame) -> DataFrame:
    """``kpi_3``: the mean length of stay in days."""
    return _compute_scalar_kpis(_count_by(gold, "stay_days"), ["kpi_3"])


def kpi_median_los(gold: DataFrame) -> DataFrame:
    """``kpi_4``: the exact, interpolated median length of stay."""
    return _compute_scalar_kpis(_count_by(gold, "stay_days"), ["kpi_4"])


def kpi_high_acuity_share(gold: DataFrame) -> DataFrame:
    """``kpi_5``: the share of high-acuity encounters; unknown severity counts as not high-acuity."""
    return _compute_scalar_kpis(_count_by(gold, "is_high_acuity"), ["kpi_5"])


def kpi_emergency_share(gold: DataFrame) -> DataFrame:
    """``kpi_6``: the share of emergency attendances."""
    return _compute_scalar_kpis(_count_by(gold, "is_emergency"), ["kpi_6"])


def kpi_top_los_department(gold: DataFrame) -> DataFrame:
    """``kpi_7``: the department with the highest mean length of stay, ranked before rounding."""
    return _top_los_department(_count_by(gold, "department", "stay_days"))


def kpi_busiest_department(gold: DataFrame) -> DataFrame:
    """``kpi_8``: the department with the most encounters, and its share of the total."""
    return _busiest_department(_count_by(gold, "department"))


def kpi_top_diagnoses(
    gold: DataFrame, k: int = STANDARD_RULES.top_diagnoses
) -> DataFrame:
    """``kpi_9``: the ``k`` most frequent diagnoses with their counts."""
    return _top_diagnoses(_count_by(gold, "primary_diagnosis"), k)


def kpi_readmission_rate(gold: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """``kpi_10``: the share of stays that are readmissions; the denominator includes first stays."""
    return _compute_scalar_kpis(aggregate_readmissions(gold, rules), ["kpi_10"])


def compute_kpis_from_aggregates(
    activity: DataFrame,
    readmissions: DataFrame,
    rules: Rules = STANDARD_RULES,
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Compute all KPIs from the results of :func:`aggregate_activity` and :func:`aggregate_readmissions`."""
    aggregates = union_tables(
        [activity, readmissions] if groups is None else [activity, readmissions, groups]
    )
    kpi_dfs = [
        _compute_scalar_kpis(aggregates, list(_KPI_EXPRESSIONS), by),
        _top_los_department(activity, by),
        _busiest_department(activity, by),
        _top_diagnoses(activity, rules.top_diagnoses, by),
    ]
    return union_tables(kpi_dfs)


def kpi_results(
    gold: DataFrame,
    rules: Rules = STANDARD_RULES,
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Compute all ten KPIs, either over all of ``gold`` or grouped by the ``by`` columns.

    For empty input, ``kpi_1`` is 0, the keyed KPIs are omitted and the others are null.
    ``groups`` lists values of ``by`` to report even if they have no rows.
    """
    gold = add_pushdown_barrier(gold, ["is_admitted", *SPAN_DATE_COLUMNS])
    return compute_kpis_from_aggregates(
        aggregate_activity(gold, by),
        aggregate_readmissions(gold, rules, by),
        rules,
        by,
        groups,
    )
