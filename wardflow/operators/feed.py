"""Encounter change feed: add, amend and void messages that may arrive late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnotnull, isnull, struct, when

from wardflow.functions.columns import join_matching_names
from wardflow.functions.text import standardized
from wardflow.operators.cleaning import standardize_text
from wardflow.operators.joins import lookup_join
from wardflow.operators.ordering import (
    first_per_group,
    add_global_row_number,
    add_lag_lead,
)
from wardflow.schemas import RAW_COLUMNS

# Standardized encounter ID, used as the key to group messages about the same encounter.
SOURCE_ID = "source_id"

# Last write wins: a later message supersedes an earlier one.
MESSAGE_SORT_COLUMNS = ("received_at", "message_id")
PAYLOAD_COLUMNS = RAW_COLUMNS[1:]


def is_void() -> Column:
    return col("change_kind") == "void"


def is_addition() -> Column:
    return col("change_kind") == "add"


def filter_messages_with_id(feed_df: DataFrame) -> DataFrame:
    """Keep the messages that have an encounter ID, and add it in standardized form as ``source_id``."""
    return feed_df.withColumn(SOURCE_ID, standardized("encounter_id")).filter(
        isnotnull(SOURCE_ID)
    )


def filter_messages_without_id(feed_df: DataFrame) -> DataFrame:
    """Keep the messages that have no encounter ID. These can insert an encounter but never update one."""
    return feed_df.filter(isnull(standardized("encounter_id")))


def get_latest_messages(messages_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest message per ``source_id`` and ``extra_keys``, which may be a void."""
    return first_per_group(
        messages_df,
        [SOURCE_ID, *extra_keys],
        [desc(name) for name in MESSAGE_SORT_COLUMNS],
    )


def build_version_history(feed_df: DataFrame) -> DataFrame:
    """Return the version number, validity interval and changed columns of each distinct message with an encounter ID."""
    messages_df = (
        standardize_text(feed_df).filter("encounter_id IS NOT NULL").distinct()
    )
    numbered_df = add_global_row_number(
        messages_df, ["encounter_id", *MESSAGE_SORT_COLUMNS], "row_no"
    )
    first_rows_df = numbered_df.groupBy("encounter_id").agg(
        F.min("row_no").alias("first_row")
    )
    versions_df = add_lag_lead(
        numbered_df,
        "row_no",
        ["encounter_id"],
        {"before": struct(*PAYLOAD_COLUMNS)},
        {"valid_to": "received_at"},
    )
    changed_columns = join_matching_names(
        {name: expr(f"NOT ({name} <=> before.{name})") for name in PAYLOAD_COLUMNS}
    )
    changes_df = versions_df.withColumn(
        "changed_columns", when(isnotnull("before"), changed_columns)
    )
    return lookup_join(changes_df, first_rows_df, ["encounter_id"]).selectExpr(
        "message_id",
        "encounter_id",
        "int(row_no - first_row + 1) AS version_no",
        "change_kind",
        "received_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "changed_columns",
    )
