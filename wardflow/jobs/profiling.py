"""Jobs for profiling the raw extract before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.analytics import estimates
from wardflow.operators import profiling, stewardship
from wardflow.sources.extract import read_table


def _read_raw_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_encounters")


def raw_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview twenty arbitrary raw rows."""
    return profiling.preview_rows(_read_raw_encounters(spark, data_dir))


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct IDs."""
    return profiling.profile_cardinality(_read_raw_encounters(spark, data_dir))


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the key columns."""
    return profiling.profile_missing(_read_raw_encounters(spark, data_dir))


def profile_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, distinct ID and missing value counts in a single row."""
    return profiling.profile_extract(_read_raw_encounters(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's null, blank and distinct counts, and its longest and most frequent values."""
    return profiling.profile_columns(_read_raw_encounters(spark, data_dir))


def date_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date formats in the extract and count the parseable values for each."""
    return profiling.profile_date_formats(_read_raw_encounters(spark, data_dir))


def unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw labels missing from the label mappings, with a suggestion where a close match exists."""
    return stewardship.find_unmapped_labels(
        _read_raw_encounters(spark, data_dir),
        read_table(spark, data_dir, "label_mappings"),
    )


def approx_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ID and row counts without a shuffle."""
    return estimates.estimate_cardinalities(_read_raw_encounters(spark, data_dir))


def approx_heavy_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder and other high-frequency patient IDs."""
    return estimates.find_frequent_patient_ids(_read_raw_encounters(spark, data_dir))
