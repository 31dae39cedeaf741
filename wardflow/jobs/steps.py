"""Read-only jobs that preview individual cleaning steps on the full extract using the standard rules."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardflow.jobs.inputs import Inputs
from wardflow.operators import cleaning, identity, labels
from wardflow.operators.identity import ROW_ID
from wardflow.plans import layers, stages
from wardflow.schemas import (
    DATE_COLUMNS,
    ENCOUNTER_KEY,
    ID_COLUMNS,
    LABEL_COLUMNS,
    RAW_COLUMNS,
)

_SPELL_COLUMNS = ("encounter_id", "admission_date", "discharge_date")


def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the extract with text trimmed, lookup columns lowercased and blanks converted to null."""
    return cleaning.standardize_text(Inputs(spark, data_dir).raw)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the standardized extract with its three date columns parsed."""
    return cleaning.parse_dates(
        cleaning.standardize_text(Inputs(spark, data_dir).raw)
    ).select(*RAW_COLUMNS)


def filter_valid_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the parsed rows that pass spell validation."""
    return cleaning.filter_valid_spells(
        cleaning.flag_spells(parse_dates(spark, data_dir))
    ).select(*RAW_COLUMNS)


def _summarize_label_mapping(
    spark: SparkSession,
    data_dir: str,
    field: str,
    normalize: Callable[..., DataFrame],
    result: str | None = None,
) -> DataFrame:
    """Return each distinct value of ``field`` in the valid rows with its normalized value and row count."""
    label_counts_df = (
        filter_valid_spells(spark, data_dir)
        .groupBy(field)
        .count()
        .withColumn("spelling", col(field))
    )
    mapped_df = normalize(label_counts_df, Inputs(spark, data_dir).dictionaries[field])
    return mapped_df.selectExpr("spelling", result or field, "count AS row_count")


def normalize_encounter_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the mapping from raw to normalized encounter types."""
    return _summarize_label_mapping(
        spark, data_dir, "encounter_type", labels.normalize_encounter_type
    )


def normalize_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the mapping from raw to normalized departments."""
    return _summarize_label_mapping(
        spark, data_dir, "department", labels.normalize_department
    )


def normalize_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the mapping from raw to normalized severity levels."""
    return _summarize_label_mapping(
        spark, data_dir, "severity_level", labels.normalize_severity
    )


def normalize_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the mapping from raw to normalized diagnoses."""
    return _summarize_label_mapping(
        spark, data_dir, "primary_diagnosis", labels.normalize_diagnosis
    )


def normalize_admitted_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the mapping from raw to normalized values of the source admission flag."""
    return _summarize_label_mapping(
        spark,
        data_dir,
        "is_admitted",
        labels.normalize_admitted_flag,
        "source_is_admitted",
    )


def _load_mapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = filter_valid_spells(spark, data_dir).select(
        "encounter_id", *LABEL_COLUMNS
    )
    return layers.map_labels(valid_df, Inputs(spark, data_dir).dictionaries)


def flag_missing_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the mapped labels before imputation, with missing values flagged."""
    return labels.flag_missing_categoricals(_load_mapped_labels(spark, data_dir))


def impute_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the mapped labels with missing values replaced by placeholders."""
    return labels.impute_categoricals(_load_mapped_labels(spark, data_dir))


def recompute_los(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each valid spell with its length of stay recomputed from its dates."""
    return cleaning.recompute_los(filter_valid_spells(spark, data_dir)).select(
        *_SPELL_COLUMNS, "length_of_stay_days"
    )


def derive_is_admitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each valid row with the admission flag derived from its encounter type."""
    encounter_types_df = impute_categoricals(spark, data_dir).select(
        "encounter_id", "encounter_type"
    )
    return cleaning.derive_is_admitted(encounter_types_df)


def flag_kpi_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which valid rows are eligible for the length-of-stay and readmission KPIs."""
    return cleaning.flag_kpi_eligibility(
        Inputs(spark, data_dir).cleaned().select(*_SPELL_COLUMNS, "is_admitted")
    )


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first row of each duplicate group, with its lineage row ID."""
    inputs = Inputs(spark, data_dir)
    lineage_df = stages.build_lineage_rows(inputs.raw, inputs.dictionaries)
    return identity.deduplicate(lineage_df.filter("is_valid")).select(
        ROW_ID, *ENCOUNTER_KEY
    )


def flag_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which deduplicated rows need a synthetic ID."""
    deduplicated_df = layers.deduplicate_encounters(Inputs(spark, data_dir).cleaned())
    return identity.flag_missing_ids(deduplicated_df.select(*ID_COLUMNS, *DATE_COLUMNS))


def sequence_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the sequence numbers assigned per patient and day to rows with a missing ID."""
    deduplicated_df = deduplicate(spark, data_dir).select(
        ROW_ID, *ID_COLUMNS, "encounter_date"
    )
    return identity.sequence_missing_ids(identity.flag_missing_ids(deduplicated_df))


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the silver table as it would be published."""
    inputs = Inputs(spark, data_dir)
    return layers.build_silver(inputs.raw, inputs.dictionaries)


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the silver rows within the reporting period."""
    return cleaning.filter_period(build_silver(spark, data_dir))


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the gold table as it would be published."""
    inputs = Inputs(spark, data_dir)
    return layers.build_gold(inputs.raw, inputs.dictionaries)
