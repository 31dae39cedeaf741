"""Intermediate stages of the cleaning pipeline, with row IDs for lineage audits and SQL inspection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wardflow.config import STANDARD_DICTIONARIES, STANDARD_RULES, Rules
from wardflow.functions.dates import in_period
from wardflow.operators import cleaning, identity, labels
from wardflow.operators.identity import ROW_ID
from wardflow.operators.joins import lookup_join
from wardflow.operators.labels import LabelMappings
from wardflow.plans import layers
from wardflow.schemas import (
    DICTIONARY_FIELDS,
    ELIGIBILITY_FLAGS,
    ENCOUNTER_KEY,
    GOLD_TABLE,
    LABEL_COLUMNS,
    RAW_COLUMNS,
    SILVER_COLUMNS,
    SILVER_TABLE,
    require_columns,
)
from wardflow.session import materialize

IMPUTED_LABELS_VIEW = "encounters_silver_impute_categoricals"
DICTIONARY_VIEWS = {
    "map_encounter_type": "encounter_type",
    "map_department": "department",
    "map_severity": "severity_level",
    "map_primary_diagnosis": "primary_diagnosis",
    "map_admitted": "is_admitted",
}


def build_stages(
    raw: DataFrame,
    dictionaries: LabelMappings = STANDARD_DICTIONARIES,
    rules: Rules = STANDARD_RULES,
    labels_only: bool = False,
) -> dict[str, DataFrame]:
    """Build every stage from raw rows to gold, keyed by view name. ``labels_only`` stops after label imputation.

    Label stages expose the standardized text (``_txt``), the mapped value (``_clean``) and the value after
    imputation (``_final``). Rows are eagerly checkpointed after row ID assignment, cleaning and
    deduplication, so querying a late stage does not recompute the whole pipeline.
    """
    stages: dict[str, DataFrame] = {}

    def add_stage(name: str, stage_df: DataFrame) -> DataFrame:
        stages[name] = stage_df
        return stage_df

    df = add_stage(
        "encounters_bronze_rowid",
        identity.add_row_id(require_columns(raw, RAW_COLUMNS)),
    )
    df = add_stage("encounters_silver_standard_txt", cleaning.standardize_text(df))
    df = cleaning.parse_dates(df, fmt=rules.date_layout)
    df = add_stage("encounters_silver_parsed_dates_flagged", cleaning.flag_spells(df))
    df = add_stage("encounters_silver_parsed_dates", cleaning.filter_valid_spells(df))

    def copy_columns(
        source_df: DataFrame, fields: Sequence[str], suffix: str
    ) -> DataFrame:
        return source_df.withColumns(
            {f"{field}_{suffix}": col(field) for field in fields}
        )

    df = copy_columns(df, DICTIONARY_FIELDS, "txt")
    for name, normalize, field in (
        (
            "encounters_silver_norm_encounter_type",
            labels.normalize_encounter_type,
            "encounter_type",
        ),
        (
            "encounters_silver_norm_department",
            labels.normalize_department,
            "department",
        ),
        (
            "encounters_silver_norm_severity",
            labels.normalize_severity,
            "severity_level",
        ),
        (
            "encounters_silver_norm_diagnosis",
            labels.normalize_diagnosis,
            "primary_diagnosis",
        ),
    ):
        df = add_stage(
            name, copy_columns(normalize(df, dictionaries[field]), [field], "clean")
        )
    df = add_stage(
        "encounters_silver_norm_admitted",
        labels.normalize_admitted_flag(df, dictionaries["is_admitted"]),
    )
    df = add_stage(
        "encounters_silver_flagged_categoricals", labels.flag_missing_categoricals(df)
    )
    df = add_stage(
        IMPUTED_LABELS_VIEW,
        copy_columns(labels.impute_categoricals(df), LABEL_COLUMNS, "final"),
    )
    if labels_only:
        return stages
    df = add_stage(
        "encounters_silver_core", df.select(ROW_ID, *RAW_COLUMNS, "source_is_admitted")
    )

    df = add_stage(
        "encounters_silver_los", cleaning.flag_los_mismatch(cleaning.recompute_los(df))
    )
    df = cleaning.derive_is_admitted(df, rules.admitted_types)
    df = add_stage(
        "encounters_silver_is_admitted_clean",
        cleaning.flag_admission_conflict(df, rules.same_day_types),
    )
    df = add_stage(
        "encounters_silver_kpi_eligibility_flags", cleaning.flag_kpi_eligibility(df)
    )
    df = add_stage(
        "encounters_silver_for_ids",
        materialize(df.select(ROW_ID, *SILVER_COLUMNS, *ELIGIBILITY_FLAGS)),
    )

    add_stage("encounters_silver_dedup_flagged", identity.flag_duplicates(df))
    df = add_stage("encounters_silver_dedup", materialize(identity.deduplicate(df)))
    df = add_stage("encounters_silver_id_flags", identity.flag_missing_ids(df))
    df = add_stage("encounters_silver_id_seq_joined", identity.sequence_missing_ids(df))
    add_stage("encounters_silver_id_null_seq", df.filter("needs_synth_id_flag = 1"))
    df = add_stage("encounters_silver_encounter_id_synth", identity.synthesize_ids(df))

    silver = add_stage(SILVER_TABLE, df.select(*SILVER_COLUMNS))
    add_stage(GOLD_TABLE, layers.to_gold(silver, rules))
    return stages


def build_dictionary_views(label_mappings: DataFrame) -> dict[str, DataFrame]:
    """Split a mapping table into one DataFrame per field, keyed by view name, to inspect alongside the stages."""
    return {
        name: label_mappings.filter(col("label_field") == field).drop("label_field")
        for name, field in DICTIONARY_VIEWS.items()
    }


def register_stage_views(stages: Mapping[str, DataFrame]) -> None:
    """Register each stage as a temporary view, replacing any existing view of that name."""
    for name, stage_df in stages.items():
        stage_df.createOrReplaceTempView(name)


def build_lineage_rows(
    raw: DataFrame,
    dictionaries: LabelMappings = STANDARD_DICTIONARIES,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return the row ID, cleaned encounter key and ``is_valid`` spell flag of every raw row."""
    numbered_df = identity.add_row_id(require_columns(raw, RAW_COLUMNS))
    cleaned = labels.impute_categoricals(
        layers.map_labels(layers.validate_spells(numbered_df, rules), dictionaries)
    )
    return materialize(
        cleaned.select(
            ROW_ID, *ENCOUNTER_KEY, cleaning.is_valid_spell().alias("is_valid")
        )
    )


def audit_ids(lineage_df: DataFrame) -> DataFrame:
    """Return the lineage rows retained in silver, with the published ID and the columns used to derive it."""
    deduplicated_df = (
        lineage_df.filter("is_valid")
        .groupBy(*ENCOUNTER_KEY)
        .agg(F.min(ROW_ID).alias(ROW_ID))
    )
    return identity.synthesize_ids(
        identity.sequence_missing_ids(identity.flag_missing_ids(deduplicated_df))
    )


def trace_lineage(lineage_df: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return each row's outcome, the ID of the row retained by deduplication and the published encounter ID."""
    retained_df = audit_ids(lineage_df).selectExpr(
        "if(needs_synth_id_flag = 1, NULL, encounter_id) AS encounter_id",
        *ENCOUNTER_KEY[1:],
        f"{ROW_ID} AS kept_row_id",
        "encounter_id AS published_encounter_id",
    )
    outcome = (
        when(~col("is_valid"), "rejected")
        .when(col(ROW_ID) != col("kept_row_id"), "duplicate")
        .when(in_period("encounter_date", rules.period), "gold")
        .otherwise("silver_only")
    )
    return lookup_join(lineage_df, retained_df, ENCOUNTER_KEY).select(
        ROW_ID, outcome.alias("outcome"), "kept_row_id", "published_encounter_id"
    )
