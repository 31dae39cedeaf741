"""Mapping of raw categorical values to canonical labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NoReturn

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, expr, isnull, octet_length

from wardflow.config import PLACEHOLDERS, STANDARD_DICTIONARIES
from wardflow.functions.columns import flag, lookup_value
from wardflow.functions.tallies import total
from wardflow.schemas import DICTIONARY_FIELDS, LABEL_COLUMNS

# Raw value to canonical label: a Python mapping, or a lookup table of ``raw_value`` and ``canonical_value``.
LabelMapping = Mapping[str, str] | DataFrame
LabelMappings = Mapping[str, LabelMapping]

# Map literal lookups are linear scans in Spark, so larger dictionaries are joined instead.
MAX_INLINE_ENTRIES = 500
# Labels are low-cardinality and heavily skewed, so broadcast the dictionary to avoid a shuffle unless it is huge.
MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_ENTRY = 64

MISSING_FLAGS = {
    "encounter_type": "flag_missing_encounter_type",
    "department": "flag_missing_department",
    "primary_diagnosis": "flag_missing_diagnosis",
    "severity_level": "flag_missing_severity",
}


def load_dictionaries(
    label_mappings: DataFrame, max_inline: int = MAX_INLINE_ENTRIES
) -> LabelMappings:
    """Split a mapping table into one dictionary per field, raising ``ValueError`` on duplicate keys.

    A table with at most ``max_inline`` entries is collected to the driver and inlined in the query,
    which avoids a join. For a larger table, each dictionary remains a DataFrame.
    """
    mappings_df = label_mappings.select(
        "label_field", "raw_value", "canonical_value"
    ).dropna()
    entries = mappings_df.take(max_inline + 1)
    if len(entries) > max_inline:
        _require_unique(mappings_df, ["label_field", "raw_value"])
        return {
            field: mappings_df.filter(F.col("label_field") == field).drop("label_field")
            for field in DICTIONARY_FIELDS
        }

    dictionaries: dict[str, dict[str, str]] = {field: {} for field in DICTIONARY_FIELDS}
    for field, raw_value, label in entries:
        field_mapping = dictionaries.setdefault(field, {})
        if raw_value in field_mapping:
            _raise_duplicate_entry(field, raw_value)
        field_mapping[raw_value] = label
    return dictionaries


def _require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    duplicate_key = df.groupBy(*keys).count().filter("count > 1").drop("count").first()
    if duplicate_key:
        _raise_duplicate_entry(*duplicate_key)


def _raise_duplicate_entry(*key_values: str) -> NoReturn:
    raise ValueError(
        f"the dictionary lists a spelling twice: {' / '.join(map(repr, key_values))}"
    )


def map_categories(
    df: DataFrame, col: str, mapping: LabelMapping, out: str | None = None
) -> DataFrame:
    """Look up ``col`` in ``mapping``, returning null for unmapped values. Never adds or removes rows."""
    out = out or col
    if isinstance(mapping, DataFrame):
        _require_unique(mapping, ["raw_value"])
        lookup_df = mapping.selectExpr(
            "raw_value AS _spelling", "canonical_value AS _label"
        )
        entry_bytes = (
            octet_length(concat_ws("", "_spelling", "_label")) + _BYTES_PER_ENTRY
        )
        if lookup_df.agg(total(entry_bytes)).first()[0] <= MAX_BROADCAST_BYTES:
            lookup_df = broadcast(lookup_df)
        joined = df.join(lookup_df, F.col(col) == F.col("_spelling"), "left")
        return joined.withColumn(out, F.col("_label")).drop("_spelling", "_label")
    return df.withColumn(out, lookup_value(col, mapping))


def build_identity_mapping(mapping: LabelMapping) -> LabelMapping:
    """Return a mapping from each canonical label in ``mapping`` to itself."""
    if isinstance(mapping, DataFrame):
        return mapping.selectExpr(
            "canonical_value AS raw_value", "canonical_value"
        ).distinct()
    return {label: label for label in mapping.values()}


def normalize_encounter_type(
    df: DataFrame, mapping: LabelMapping = STANDARD_DICTIONARIES["encounter_type"]
) -> DataFrame:
    """Map the standardized encounter type to its canonical label, or null if unmapped."""
    return map_categories(df, "encounter_type", mapping)


def normalize_department(
    df: DataFrame, mapping: LabelMapping = STANDARD_DICTIONARIES["department"]
) -> DataFrame:
    """Map the standardized department to its canonical label, or null if unmapped."""
    return map_categories(df, "department", mapping)


def normalize_severity(
    df: DataFrame, mapping: LabelMapping = STANDARD_DICTIONARIES["severity_level"]
) -> DataFrame:
    """Map the standardized severity to its canonical label, or null if unmapped."""
    return map_categories(df, "severity_level", mapping)


def normalize_diagnosis(
    df: DataFrame, mapping: LabelMapping = STANDARD_DICTIONARIES["primary_diagnosis"]
) -> DataFrame:
    """Map the standardized diagnosis to its canonical label, or null (not ``Other``) if unmapped."""
    return map_categories(df, "primary_diagnosis", mapping)


def normalize_admitted_flag(
    df: DataFrame, mapping: LabelMapping = STANDARD_DICTIONARIES["is_admitted"]
) -> DataFrame:
    """Parse the standardized source flag into ``source_is_admitted``: 1, 0, or null if unmapped."""
    mapped = map_categories(df, "is_admitted", mapping, out="source_is_admitted")
    to_int_sql = "CASE source_is_admitted WHEN '1' THEN 1 WHEN '0' THEN 0 END"
    return mapped.withColumn("source_is_admitted", expr(to_int_sql))


def flag_missing_categoricals(
    df: DataFrame, cols: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Flag labels that are null after mapping because the source value was missing or unmapped."""
    return df.withColumns(
        {
            MISSING_FLAGS.get(name, f"flag_missing_{name}"): flag(isnull(name))
            for name in cols
        }
    )


def impute_categoricals(
    df: DataFrame, placeholders: Mapping[str, str] = PLACEHOLDERS
) -> DataFrame:
    """Fill null labels with their placeholder so they appear as a separate group in every report."""
    return df.fillna(dict(placeholders))
