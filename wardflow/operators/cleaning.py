"""Row-level cleaning steps. None requires a shuffle, and all support streaming DataFrames.

Each step updates a column in place and adds audit flags that record what it did; Spark prunes any
flag columns that a query does not read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, expr, isnotnull, when

from wardflow.config import STANDARD_RULES, Period, Rules
from wardflow.functions.columns import flag
from wardflow.functions.dates import in_period, parse_date
from wardflow.functions.numbers import parse_whole_number
from wardflow.functions.text import standardized, trimmed
from wardflow.operators.fences import add_pushdown_barrier
from wardflow.schemas import DATE_COLUMNS, DICTIONARY_FIELDS, ID_COLUMNS

LOWERCASE_COLUMNS = (*ID_COLUMNS, *DICTIONARY_FIELDS)
PARSED_COLUMNS = (*DATE_COLUMNS, "length_of_stay_days")


def standardize_text(
    df: DataFrame,
    lower_cols: Sequence[str] = LOWERCASE_COLUMNS,
    trim_cols: Sequence[str] = PARSED_COLUMNS,
) -> DataFrame:
    """Cast to string, trim and convert blanks to null; also lowercase the columns used for matching."""
    lowercase_exprs = {name: standardized(name) for name in lower_cols}
    return df.withColumns(lowercase_exprs | {name: trimmed(name) for name in trim_cols})


def parse_dates(
    df: DataFrame,
    cols: Sequence[str] = DATE_COLUMNS,
    fmt: str = STANDARD_RULES.date_layout,
) -> DataFrame:
    """Parse trimmed date strings, yielding null if invalid. The original string is kept as ``<column>_txt``."""
    first_col, *other_cols = cols
    renamed_df = df.withColumnsRenamed({name: f"{name}_txt" for name in cols})
    # Pushdown barriers ensure each string is parsed once however many filters reference the date, and
    # let a filter on the first date drop a row before its other dates are parsed.
    parsed_df = add_pushdown_barrier(
        renamed_df.withColumn(first_col, parse_date(f"{first_col}_txt", fmt)),
        [first_col],
    )

    def parse_or_reuse(name: str) -> Column:
        # Most visits are same-day, so their date strings match and the first parsed date can be reused.
        matches_first = expr(f"`{name}_txt` = `{first_col}_txt`")
        return when(matches_first, col(first_col)).otherwise(
            parse_date(f"{name}_txt", fmt)
        )

    return (
        add_pushdown_barrier(
            parsed_df.withColumns({name: parse_or_reuse(name) for name in other_cols}),
            other_cols,
        )
        if other_cols
        else parsed_df
    )


def flag_spells(
    df: DataFrame, start: str = "admission_date", end: str = "discharge_date"
) -> DataFrame:
    """Flag whether a spell has an end date, and whether its start date is null or on or before the end date."""
    return df.withColumns(
        {
            "has_discharge_date": flag(isnotnull(end)),
            "is_discharge_on_or_after_admission": flag(
                f"`{start}` IS NULL OR `{start}` <= `{end}`"
            ),
        }
    )


def is_valid_spell() -> Column:
    """Return a predicate for rows that passed both checks in :func:`flag_spells`."""
    return expr("has_discharge_date = 1 AND is_discharge_on_or_after_admission = 1")


def filter_valid_spells(df: DataFrame) -> DataFrame:
    """Keep the rows that passed :func:`flag_spells`, regardless of encounter type."""
    return df.filter(is_valid_spell())


def recompute_los(
    df: DataFrame, start: str = "admission_date", end: str = "discharge_date"
) -> DataFrame:
    """Recompute length of stay as the days between the dates, or null if they are missing or reversed.

    The source value is never used as a fallback. It is kept as ``length_of_stay_days_txt`` for auditing.
    """
    los_days = datediff(end, start)
    return df.withColumnRenamed(
        "length_of_stay_days", "length_of_stay_days_txt"
    ).withColumn("length_of_stay_days", when(los_days >= 0, los_days))


def flag_los_mismatch(df: DataFrame) -> DataFrame:
    """Parse the source length of stay as ``source_los`` and flag it if missing, invalid or inconsistent with the dates."""
    return df.withColumn(
        "source_los", parse_whole_number("length_of_stay_days_txt")
    ).withColumn(
        "flag_los_mismatch",
        flag("source_los IS NULL OR source_los != length_of_stay_days"),
    )


def derive_is_admitted(
    df: DataFrame, admitted_types: Sequence[str] = STANDARD_RULES.admitted_types
) -> DataFrame:
    """Derive ``is_admitted`` from the canonical encounter type, ignoring the source flag."""
    return df.withColumn(
        "is_admitted", flag(col("encounter_type").isin(*admitted_types))
    )


def flag_admission_conflict(
    df: DataFrame, same_day_types: Sequence[str] = STANDARD_RULES.same_day_types
) -> DataFrame:
    """Flag rows whose source admission flag contradicts a known encounter type."""
    has_known_type = expr("is_admitted = 1") | col("encounter_type").isin(
        *same_day_types
    )
    is_mismatch = expr("source_is_admitted != is_admitted")
    return df.withColumn(
        "is_admitted_inconsistent_flag", flag(has_known_type & is_mismatch)
    )


def flag_kpi_eligibility(df: DataFrame) -> DataFrame:
    """Flag rows eligible for length-of-stay KPIs (valid date range) and readmission KPIs (also admitted, i.e. stays)."""
    return df.withColumns(
        {
            "los_eligible_flag": flag("admission_date <= discharge_date"),
            "readmission_eligible_flag": flag(is_stay()),
        }
    )


def is_stay() -> Column:
    """Return a predicate for cleaned rows that are admissions with a valid date range."""
    return expr("is_admitted = 1 AND admission_date <= discharge_date")


def stay_days() -> Column:
    """Return the length of stay for rows matching :func:`is_stay`, and null otherwise."""
    return when(is_stay(), col("length_of_stay_days"))


def flag_case_mix(df: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Flag high-acuity rows by severity and emergencies by encounter type, regardless of department."""
    return df.withColumns(
        {
            "is_high_acuity": flag(
                col("severity_level").isin(*rules.high_acuity_levels)
            ),
            "is_emergency": flag(col("encounter_type") == rules.emergency_type),
        }
    )


def filter_period(
    df: DataFrame,
    date_col: str = "encounter_date",
    period: Period = STANDARD_RULES.period,
) -> DataFrame:
    """Keep the rows dated within ``period``; rows with a null date are dropped."""
    return df.filter(in_period(date_col, period))
