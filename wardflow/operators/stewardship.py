"""Label dictionary maintenance: finding unmapped values, then validating and upserting proposed entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    explode,
    expr,
    isnotnull,
    levenshtein,
    sequence,
    struct,
    when,
)

from wardflow.functions.tallies import total
from wardflow.functions.text import standardized, trimmed
from wardflow.operators.joins import lookup_join
from wardflow.operators.profiling import count_column_values
from wardflow.schemas import DICTIONARY_FIELDS, LABEL_COLUMNS

MAPPING_KEY = ("label_field", "spelling")
ACCEPTED_STATUSES = ("new", "replaces")
REJECTED_STATUSES = ("invalid", "conflict")


def find_unmapped_labels(
    raw: DataFrame, label_mappings: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return unmapped values with their row counts and the nearest dictionary entry within ``max_edits`` edits."""
    existing_mappings = label_mappings.withColumnRenamed("raw_value", "spelling")
    unmapped = (
        count_column_values(raw, LABEL_COLUMNS)
        .groupBy(
            col("column_name").alias("label_field"),
            standardized("value").alias("spelling"),
        )
        .agg(F.sum("count").alias("row_count"))
        .filter("spelling IS NOT NULL")
        .join(existing_mappings, list(MAPPING_KEY), "left_anti")
    )
    # An edit changes the length by at most one, so use length as a blocking key for the fuzzy join.
    entry_length = char_length("raw_value")
    candidates = label_mappings.withColumnRenamed(
        "label_field", "entry_field"
    ).withColumn(
        "reach", explode(sequence(entry_length - max_edits, entry_length + max_edits))
    )
    edit_distance = levenshtein("spelling", "raw_value")
    is_fuzzy_match = expr(
        "label_field = entry_field AND char_length(spelling) = reach"
    ) & (edit_distance <= max_edits)
    return (
        unmapped.join(candidates, is_fuzzy_match, "left")
        .groupBy(*MAPPING_KEY, "row_count")
        .agg(
            F.min(
                struct(edit_distance.alias("edits"), "raw_value", "canonical_value")
            ).alias("best")
        )
        .selectExpr(
            *MAPPING_KEY,
            "row_count",
            "best.raw_value AS nearest_spelling",
            "best.edits",
            "best.canonical_value AS suggested_label",
        )
    )


def validate_proposals(proposals: DataFrame, label_mappings: DataFrame) -> DataFrame:
    """Assign each proposed entry a ``status``, so that no raw value can be mapped to two labels.

    In order of precedence: ``invalid``, ``conflict`` (with another proposal), ``repeat`` (of an earlier
    proposal), ``unchanged`` or ``replaces`` (the raw value is already mapped), otherwise ``new``.
    """
    normalized = proposals.select(
        "proposal_id",
        "label_field",
        standardized("raw_value").alias("spelling"),
        trimmed("canonical_value").alias("label"),
    )
    is_valid = (
        col("label_field").isin(*DICTIONARY_FIELDS)
        & isnotnull("spelling")
        & isnotnull("label")
    )
    key_summary = (
        normalized.filter(is_valid)
        .groupBy(*MAPPING_KEY)
        .agg(
            (F.min("label") != F.max("label")).alias("disputed"),
            F.min("proposal_id").alias("first_id"),
        )
    )
    existing_mappings = label_mappings.selectExpr(
        "label_field", "raw_value AS spelling", "canonical_value AS listed_label"
    )
    status = (
        when(~is_valid.eqNullSafe(True), "invalid")
        .when(col("disputed"), "conflict")
        .when(expr("proposal_id > first_id"), "repeat")
        .when(expr("label = listed_label"), "unchanged")
        .when(isnotnull("listed_label"), "replaces")
        .otherwise("new")
    )
    return lookup_join(
        lookup_join(normalized, key_summary, MAPPING_KEY),
        existing_mappings,
        MAPPING_KEY,
    ).select(*normalized.columns, status.alias("status"))


def upsert_proposals(
    label_mappings: DataFrame, validated_proposals: DataFrame
) -> DataFrame:
    """Return the mapping table with the accepted proposals upserted."""
    accepted = validated_proposals.filter(
        col("status").isin(*ACCEPTED_STATUSES)
    ).selectExpr("label_field", "spelling AS raw_value", "label AS canonical_value")
    return label_mappings.join(
        accepted, ["label_field", "raw_value"], "left_anti"
    ).unionByName(accepted)


def compare_label_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare row counts per label between two versions of silver."""
    before_counts = count_column_values(before, LABEL_COLUMNS).toDF(
        "label_field", "label", "rows_before"
    )
    after_counts = count_column_values(after, LABEL_COLUMNS).toDF(
        "label_field", "label", "rows_after"
    )
    return (
        before_counts.unionByName(after_counts, allowMissingColumns=True)
        .groupBy("label_field", "label")
        .agg(
            total("rows_before").alias("rows_before"),
            total("rows_after").alias("rows_after"),
        )
    )
