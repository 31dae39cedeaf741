"""Row identity: lineage row IDs, deduplication and synthetic encounter IDs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, isnull, lit, replace

from wardflow.functions.columns import ascending, flag
from wardflow.operators.ordering import (
    first_per_group,
    add_global_row_number,
    row_block_id,
    add_running_total,
)
from wardflow.schemas import DATE_COLUMNS, ENCOUNTER_KEY, LABEL_COLUMNS

ROW_ID = "bronze_row_id"

# Raw rows are sorted by these values as stored. Every column is included, so only exact duplicates tie.
SPELL_SORT_COLUMNS = ("patient_id", *DATE_COLUMNS)
DETAIL_SORT_COLUMNS = ("encounter_id", *LABEL_COLUMNS)
ROW_SORT_COLUMNS = (
    *SPELL_SORT_COLUMNS,
    *DETAIL_SORT_COLUMNS,
    "is_admitted",
    "length_of_stay_days",
)


def add_row_id(df: DataFrame, order_by: Sequence[str] = ROW_SORT_COLUMNS) -> DataFrame:
    """Prepend a consecutive row ID column that is independent of input order and partitioning."""
    return add_global_row_number(df, order_by, ROW_ID, copies=True).select(
        ROW_ID, *df.columns
    )


def flag_duplicates(
    df: DataFrame, keys: Sequence[str] = ENCOUNTER_KEY, row_id_col: str = ROW_ID
) -> DataFrame:
    """Rank rows with equal ``keys`` (null-safe) by row ID and flag all but the first as duplicates."""
    ranked_df = add_running_total(
        df,
        keys,
        row_block_id(row_id_col),
        [row_id_col],
        running="duplicate_rank",
        total="set_size",
    )
    return ranked_df.withColumn("duplicate_row_flag", flag("duplicate_rank > 1"))


def deduplicate(
    df: DataFrame,
    keys: Sequence[str] = ENCOUNTER_KEY,
    order_by: Sequence[str] = (ROW_ID,),
) -> DataFrame:
    """Deduplicate on ``keys`` (null-safe), keeping the first row by ``order_by``."""
    return first_per_group(df, keys, ascending(order_by))


def flag_missing_ids(df: DataFrame, id_col: str = "encounter_id") -> DataFrame:
    """Flag the rows that need a synthetic ID."""
    return df.withColumn("needs_synth_id_flag", flag(isnull(id_col)))


def number_rows_per_patient_day(
    df: DataFrame,
    order_by: str,
    block: Column,
    entity_col: str = "patient_id",
    date_col: str = "encounter_date",
) -> DataFrame:
    """Add the row number and row count within each patient and day.

    ``block`` is a coarse bucketing of ``order_by``. It spreads a skewed key over many tasks, as when
    an outage causes a whole day to be booked to one placeholder patient.
    """
    return add_running_total(
        df,
        [entity_col, date_col],
        block,
        [order_by],
        "seq_for_patient_day",
        "cnt_for_patient_day",
    )


def sequence_missing_ids(
    df: DataFrame,
    entity_col: str = "patient_id",
    date_col: str = "encounter_date",
    row_id_col: str = ROW_ID,
) -> DataFrame:
    """Number the rows flagged by :func:`flag_missing_ids` per patient and day; other rows get nulls."""
    numbered_df = number_rows_per_patient_day(
        df.filter("needs_synth_id_flag = 1"),
        row_id_col,
        row_block_id(row_id_col),
        entity_col,
        date_col,
    )
    return df.filter("needs_synth_id_flag = 0").unionByName(
        numbered_df, allowMissingColumns=True
    )


def synthesize_ids(
    df: DataFrame,
    id_col: str = "encounter_id",
    entity_col: str = "patient_id",
    date_col: str = "encounter_date",
) -> DataFrame:
    """Fill missing IDs with the patient ID, ``YYYYMMDD`` and, if needed to disambiguate, a two-digit sequence number.

    The ID stays null if the patient or date is null. From the 100th row of a patient and day, the
    sequence number is truncated to its first two digits, so synthetic IDs can collide.
    """
    date_str = replace(col(date_col).cast("string"), lit("-"))
    suffix = expr(
        "if(cnt_for_patient_day > 1, lpad(string(seq_for_patient_day), 2, '0'), '')"
    )
    return df.withColumns(
        {
            "encounter_id_was_synthetic_flag": flag(isnull(id_col)),
            id_col: coalesce(id_col, concat(entity_col, date_str, suffix)),
        }
    )
