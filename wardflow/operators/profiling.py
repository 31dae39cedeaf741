"""Data profiling of the raw extract, before any cleaning."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    translate,
    when,
)

from wardflow.config import STANDARD_RULES
from wardflow.functions.columns import ascending, flag
from wardflow.functions.dates import parse_date
from wardflow.functions.tallies import weighted_count, weighted_sum
from wardflow.functions.text import trimmed
from wardflow.schemas import DATE_COLUMNS, ID_COLUMNS

# Columns to count nulls in, in report order, and the subset where blank strings also count as null.
NULL_COUNT_COLUMNS = (
    "encounter_id",
    *DATE_COLUMNS,
    "department",
    "severity_level",
    "primary_diagnosis",
    "length_of_stay_days",
    "is_admitted",
)
BLANK_AS_NULL_COLUMNS = (
    *DATE_COLUMNS,
    "department",
    "severity_level",
    "primary_diagnosis",
)


def preview_rows(df: DataFrame, n: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """Return ``n`` arbitrary rows, or the first ``n`` by ``order_by`` if given."""
    return (df.orderBy(*ascending(order_by)) if order_by else df).limit(n)


def _cardinality_aggs(id_cols: Sequence[str]) -> list[Column]:
    return [
        count("*").alias("total_rows"),
        *[count_distinct(name).alias(f"distinct_{name}s") for name in id_cols],
    ]


def _null_count_aggs(cols: Sequence[str], blank_cols: Sequence[str]) -> list[Column]:
    return [
        F.sum(flag(isnull(trimmed(name) if name in blank_cols else name))).alias(
            f"null_{name}"
        )
        for name in cols
    ]


def profile_cardinality(
    raw: DataFrame, id_cols: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Return the row count and the exact count of distinct non-null values in each ID column."""
    return raw.agg(*_cardinality_aggs(id_cols))


def profile_missing(
    raw: DataFrame,
    null_cols: Sequence[str] = NULL_COUNT_COLUMNS,
    blank_cols: Sequence[str] = BLANK_AS_NULL_COLUMNS,
) -> DataFrame:
    """Count the nulls in each of ``null_cols``, treating blank strings in ``blank_cols`` as null."""
    return raw.agg(*_null_count_aggs(null_cols, blank_cols))


def profile_extract(raw: DataFrame) -> DataFrame:
    """:func:`profile_cardinality` and :func:`profile_missing` as one row, from one scan."""
    return raw.agg(
        *_cardinality_aggs(ID_COLUMNS),
        *_null_count_aggs(NULL_COUNT_COLUMNS, BLANK_AS_NULL_COLUMNS),
    )


def count_column_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count rows per ``column_name`` and string ``value``, so later steps process each distinct value once."""
    string_df = df.select(*[col(name).cast("string") for name in cols])
    return (
        string_df.unpivot([], list(cols), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the null, blank and distinct counts, maximum length and most frequent value of each column."""
    column_names_df = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    # Pre-aggregate values with the same frequency, since there are few distinct frequencies.
    by_frequency = (
        count_column_values(df, df.columns)
        .groupBy("column_name", "count")
        .agg(
            count_if(isnull("value")).alias("nulls"),
            count_if(isnotnull("value") & isnull(trimmed("value"))).alias("blanks"),
            count("value").alias("values"),
            F.max(char_length("value")).alias("longest"),
            F.min("value").alias("smallest"),
        )
    )
    frequency = when(col("values") > 0, col("count"))
    return (
        by_frequency.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            weighted_sum("nulls").alias("null_rows"),
            weighted_sum("blanks").alias("blank_rows"),
            coalesce(F.sum("values"), lit(0)).alias("distinct_values"),
            F.max("longest").alias("max_length"),
            max_by("smallest", frequency).alias("top_value"),
            coalesce(F.max(frequency), lit(0)).alias("top_rows"),
        )
    )


def profile_date_formats(
    raw: DataFrame,
    cols: Sequence[str] = DATE_COLUMNS,
    date_format: str = STANDARD_RULES.date_layout,
) -> DataFrame:
    """Count total and parseable rows per date column and pattern (digits masked as 9, letters as a)."""
    pattern = translate(
        "text",
        string.digits + string.ascii_letters,
        "9" * 10 + "a" * len(string.ascii_letters),
    )
    return (
        count_column_values(raw, cols)
        .withColumn("text", trimmed("value"))
        .groupBy("column_name", pattern.alias("shape"))
        .agg(
            F.sum("count").alias("row_count"),
            weighted_count(parse_date("text", date_format)).alias("parsed_rows"),
            F.min("text").alias("example"),
        )
    )
