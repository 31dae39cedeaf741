"""Jobs for the ten operational KPIs: individual metrics, publishing, yearly backfills and reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from wardflow.config import STANDARD_RULES, Period, Rules
from wardflow.jobs.inputs import DataDir, Inputs
from wardflow.operators import kpis
from wardflow.operators.reconcile import DEFAULT_TOLERANCE, reconcile_kpis
from wardflow.plans.publishing import (
    register_kpi_views,
    write_kpi_results,
    write_yearly_kpis,
)
from wardflow.schemas import KPI_TABLE
from wardflow.session import resolve_output_dir

# Rules for a hospital that reports by financial year and uses stricter KPI definitions.
FINANCIAL_YEAR_RULES = Rules(
    period=Period(date(2024, 4, 1), date(2025, 4, 1)),
    admitted_types=("Inpatient",),
    high_acuity_levels=("Critical",),
    readmission_min_days=1,
    readmission_max_days=28,
    top_diagnoses=5,
)


def _load_gold(spark: SparkSession, data_dir: DataDir, rules: Rules) -> DataFrame:
    return Inputs(spark, data_dir, rules).gold(repair_ids=False)


def kpi_results(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute the ten KPIs directly from the extract without writing any output."""
    return kpis.kpi_results(_load_gold(spark, data_dir, rules), rules)


def kpi_results_publish(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Publish the KPIs as the ``kpi_results`` table, a CSV file and ten views."""
    published_df = write_kpi_results(
        kpi_results(spark, data_dir, rules),
        f"{resolve_output_dir(spark, out_dir)}/{KPI_TABLE}",
    )
    register_kpi_views(published_df)
    return published_df


def kpis_with_custom_rules(
    spark: SparkSession, data_dir: DataDir, rules: Rules = FINANCIAL_YEAR_RULES
) -> DataFrame:
    """Compute the KPIs with custom rules, defaulting to the financial-year rules."""
    return kpi_results(spark, data_dir, rules)


def kpis_by_year(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    years: Sequence[int] | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Backfill the KPIs for every encounter year, or recompute only ``years``."""
    silver_df = Inputs(spark, data_dir, rules).silver(repair_ids=False)
    return write_yearly_kpis(
        silver_df, f"{resolve_output_dir(spark, out_dir)}/kpis_by_year", rules, years
    )


def kpi_reconcile(
    spark: SparkSession,
    data_dir: DataDir,
    tolerance: Decimal | float = DEFAULT_TOLERANCE,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Reconcile team-reported KPIs against the computed values."""
    reported_df = Inputs(spark, data_dir).table("reported_kpis")
    return reconcile_kpis(kpi_results(spark, data_dir, rules), reported_df, tolerance)


def kpi_total_encounters(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count the encounters in the reporting period."""
    return kpis.kpi_total_encounters(_load_gold(spark, data_dir, rules))


def kpi_admission_rate(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute the share of encounters that were admissions."""
    return kpis.kpi_admission_rate(_load_gold(spark, data_dir, rules))


def kpi_avg_los(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute the mean length of stay."""
    return kpis.kpi_avg_los(_load_gold(spark, data_dir, rules))


def kpi_median_los(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute the median length of stay."""
    return kpis.kpi_median_los(_load_gold(spark, data_dir, rules))


def kpi_high_acuity_share(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute the share of high-acuity encounters."""
    return kpis.kpi_high_acuity_share(_load_gold(spark, data_dir, rules))


def kpi_emergency_share(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute the share of emergency attendances."""
    return kpis.kpi_emergency_share(_load_gold(spark, data_dir, rules))


def kpi_top_los_department(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the department with the highest mean length of stay."""
    return kpis.kpi_top_los_department(_load_gold(spark, data_dir, rules))


def kpi_busiest_department(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the department with the most encounters."""
    return kpis.kpi_busiest_department(_load_gold(spark, data_dir, rules))


def kpi_top_diagnoses(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the most frequent diagnoses (top three by default)."""
    return kpis.kpi_top_diagnoses(
        _load_gold(spark, data_dir, rules), rules.top_diagnoses
    )


def kpi_readmission_rate(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute the share of stays starting within 30 days (by default) of the previous discharge."""
    return kpis.kpi_readmission_rate(_load_gold(spark, data_dir, rules), rules)
