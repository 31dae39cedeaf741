"""Transformations from the raw extract to the silver and gold layers.

Cleaning is row-wise; deduplication is the only shuffle of the full extract.
No row IDs are computed here. Order matters only among the few rows without an encounter ID,
so only those rows carry their raw values as a sort key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from wardflow.config import STANDARD_DICTIONARIES, STANDARD_RULES, Rules
from wardflow.functions.columns import encode_sort_key
from wardflow.functions.text import trimmed
from wardflow.operators import cleaning, identity, labels
from wardflow.operators.fences import add_pushdown_barrier
from wardflow.operators.labels import LabelMappings
from wardflow.schemas import DATE_COLUMNS, RAW_COLUMNS, SILVER_COLUMNS, require_columns

# Sort key built from the raw values of rows without a source ID; null on all other rows.
SOURCE_ORDER = "source_order"


def validate_spells(raw: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Standardize text, parse dates and add spell validation flags to all rows."""
    return cleaning.flag_spells(
        cleaning.parse_dates(cleaning.standardize_text(raw), fmt=rules.date_layout)
    )


def map_labels(
    df: DataFrame, dictionaries: LabelMappings = STANDARD_DICTIONARIES
) -> DataFrame:
    """Map the four standardized label columns to canonical values; unmapped labels become null."""
    return (
        df.transform(labels.normalize_encounter_type, dictionaries["encounter_type"])
        .transform(labels.normalize_department, dictionaries["department"])
        .transform(labels.normalize_diagnosis, dictionaries["primary_diagnosis"])
        .transform(labels.normalize_severity, dictionaries["severity_level"])
    )


def clean_rows(
    raw: DataFrame,
    dictionaries: LabelMappings = STANDARD_DICTIONARIES,
    rules: Rules = STANDARD_RULES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the cleaned valid spells, including duplicates. Extra columns not in ``carry`` are dropped."""
    raw = require_columns(raw, [*RAW_COLUMNS, *carry])
    sort_key = struct(
        encode_sort_key(identity.SPELL_SORT_COLUMNS).alias("spell"),
        encode_sort_key(identity.DETAIL_SORT_COLUMNS).alias("detail"),
    )
    return (
        validate_spells(
            raw.withColumn(
                SOURCE_ORDER, when(isnull(trimmed("encounter_id")), sort_key)
            ),
            rules,
        )
        .transform(cleaning.filter_valid_spells)
        .transform(map_labels, dictionaries)
        .transform(labels.impute_categoricals)
        .transform(cleaning.recompute_los)
        .transform(cleaning.derive_is_admitted, rules.admitted_types)
    )


def audit_rows(
    raw: DataFrame,
    dictionaries: LabelMappings = STANDARD_DICTIONARIES,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return all rows, including invalid spells, with cleaned values and every data quality flag."""
    return (
        validate_spells(raw, rules)
        .transform(map_labels, dictionaries)
        .transform(labels.normalize_admitted_flag, dictionaries["is_admitted"])
        .transform(labels.flag_missing_categoricals)
        .transform(labels.impute_categoricals)
        .transform(cleaning.recompute_los)
        .transform(cleaning.flag_los_mismatch)
        .transform(cleaning.derive_is_admitted, rules.admitted_types)
        .transform(cleaning.flag_admission_conflict, rules.same_day_types)
    )


def get_rejected_rows(raw: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return the rows that fail spell validation, with their original values and a rejection ``reason``."""
    dates_df = cleaning.standardize_text(
        raw.select(struct("*").alias("stored"), *DATE_COLUMNS), (), DATE_COLUMNS
    )
    flagged_df = cleaning.flag_spells(
        cleaning.parse_dates(
            dates_df, ("admission_date", "discharge_date"), rules.date_layout
        )
    )
    reason = (
        when(isnull("discharge_date_txt"), "missing_discharge")
        .when(isnull("discharge_date"), "unreadable_discharge")
        .otherwise("discharge_before_admission")
    )
    return flagged_df.filter(~cleaning.is_valid_spell()).select(
        "stored.*", reason.alias("reason")
    )


def deduplicate_encounters(cleaned: DataFrame) -> DataFrame:
    """Return distinct silver rows without generating missing IDs, for reports that never show or join on the ID."""
    return cleaned.selectExpr(*SILVER_COLUMNS).distinct()


def get_encounters_with_source_id(cleaned: DataFrame) -> DataFrame:
    """Return the deduplicated silver rows that have a source ID."""
    return deduplicate_encounters(cleaned.filter("encounter_id IS NOT NULL"))


def build_encounters_with_synthetic_id(cleaned: DataFrame) -> DataFrame:
    """Deduplicate the rows without a source ID and assign synthetic IDs, keeping their sort key."""
    missing_id_df = cleaned.filter("encounter_id IS NULL").selectExpr(
        *SILVER_COLUMNS, SOURCE_ORDER
    )
    deduplicated_df = identity.deduplicate(
        missing_id_df, SILVER_COLUMNS, [SOURCE_ORDER]
    )
    # Deduplicated rows with the same raw patient and dates differ only in their labels, so the
    # label mappings bound the block size.
    numbered_df = identity.number_rows_per_patient_day(
        deduplicated_df, SOURCE_ORDER, block=col(f"{SOURCE_ORDER}.spell")
    )
    return identity.synthesize_ids(numbered_df).selectExpr(
        *SILVER_COLUMNS, SOURCE_ORDER
    )


def resolve_encounters(cleaned: DataFrame) -> DataFrame:
    """Deduplicate rows and generate missing IDs. ``source_order`` is set on exactly the rows with a synthetic ID."""
    # The pushdown barrier lets both branches reuse the same shuffle, so the extract is scanned only once.
    distinct_df = add_pushdown_barrier(
        cleaned.selectExpr(*SILVER_COLUMNS, SOURCE_ORDER).distinct(), SILVER_COLUMNS
    )
    distinct_df = distinct_df.selectExpr(*SILVER_COLUMNS, SOURCE_ORDER)
    return distinct_df.filter("encounter_id IS NOT NULL").unionByName(
        build_encounters_with_synthetic_id(distinct_df)
    )


def build_silver(
    raw: DataFrame,
    dictionaries: LabelMappings = STANDARD_DICTIONARIES,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Build silver for all years: deduplicated valid spells with canonical labels and missing IDs generated."""
    return resolve_encounters(clean_rows(raw, dictionaries, rules)).drop(SOURCE_ORDER)


def add_gold_flags(silver: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Add the eligibility and case-mix flags used by the KPIs."""
    return cleaning.flag_case_mix(cleaning.flag_kpi_eligibility(silver), rules)


def to_gold(silver: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Filter silver to the reporting period and add the flags used by the KPIs."""
    return add_gold_flags(cleaning.filter_period(silver, period=rules.period), rules)


def build_gold(
    raw: DataFrame,
    dictionaries: LabelMappings = STANDARD_DICTIONARIES,
    rules: Rules = STANDARD_RULES,
    stays_only: bool = False,
) -> DataFrame:
    """Build gold directly from the extract, optionally restricted to stays.

    Deduplication and synthetic ID generation never span encounter dates, so rows outside the period
    are filtered out before the shuffle. So are rows excluded by ``stays_only``, unless they affect synthetic IDs.
    """
    row_filter = cleaning.is_stay() if stays_only else lit(True)
    period_df = cleaning.filter_period(
        clean_rows(raw, dictionaries, rules), period=rules.period
    )
    resolved_df = resolve_encounters(
        period_df.filter(row_filter | isnull("encounter_id"))
    )
    return add_gold_flags(resolved_df.filter(row_filter).drop(SOURCE_ORDER), rules)
