"""Data quality audit jobs that report what cleaning changed, removed and missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull

from wardflow.analytics.estimates import draw_audit_sample
from wardflow.config import STANDARD_RULES, Rules
from wardflow.jobs.inputs import Inputs
from wardflow.operators import cleaning, identity, quality
from wardflow.operators.feed import is_void
from wardflow.operators.identity import ROW_ID
from wardflow.operators.labels import MISSING_FLAGS
from wardflow.plans import layers, stages
from wardflow.schemas import DATE_COLUMNS, GOLD_TABLE, LABEL_COLUMNS
from wardflow.session import materialize, resolve_output_dir
from wardflow.sources.store import publish_table

_LOS_AUDIT_COLUMNS = (
    "source_los",
    "length_of_stay_days AS computed_los",
    "flag_los_mismatch",
)


def _load_valid_rows(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    return cleaning.filter_valid_spells(Inputs(spark, data_dir, rules).audited())


def _load_traced_rows(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    inputs = Inputs(spark, data_dir, rules)
    return stages.build_lineage_rows(inputs.raw, inputs.dictionaries, rules)


def bronze_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw row a consecutive, deterministic row ID for lineage tracking."""
    return identity.add_row_id(Inputs(spark, data_dir).raw)


def spell_date_flags(
    spark: SparkSession, data_dir: str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return each row's date strings, parsed dates and the two spell validation flags."""
    return layers.validate_spells(Inputs(spark, data_dir).raw, rules).select(
        *[f"{name}_txt" for name in DATE_COLUMNS],
        *DATE_COLUMNS,
        "has_discharge_date",
        "is_discharge_on_or_after_admission",
    )


def rejected_spells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Quarantine the rows that fail spell validation, partitioned by rejection reason."""
    rejected_df = layers.get_rejected_rows(Inputs(spark, data_dir).raw, rules)
    return publish_table(
        rejected_df,
        f"{resolve_output_dir(spark, out_dir)}/quarantine/rejected_spells",
        ["reason"],
    )


def normalize_labels(
    spark: SparkSession, data_dir: str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return each valid row's canonical labels, with flags for those that were imputed."""
    return _load_valid_rows(spark, data_dir, rules).select(
        "encounter_id", *LABEL_COLUMNS, *MISSING_FLAGS.values()
    )


def label_gap_trace(
    spark: SparkSession, data_dir: str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return rows with a placeholder label and their unmapped source values, using the label stage views."""
    inputs = Inputs(spark, data_dir, rules)
    flag_cols = MISSING_FLAGS.values()
    stages.register_stage_views(
        stages.build_stages(inputs.raw, inputs.dictionaries, rules, labels_only=True)
    )
    stage_cols = [
        f"{label}_{suffix}"
        for label in LABEL_COLUMNS
        for suffix in ("txt", "clean", "final")
    ]
    return (
        spark.table(stages.IMPUTED_LABELS_VIEW)
        .filter(greatest(*flag_cols) == 1)
        .select(ROW_ID, *stage_cols, *flag_cols)
    )


def los_mismatch_audit(
    spark: SparkSession, data_dir: str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compare each valid row's source length of stay with the value computed from its dates."""
    valid_df = cleaning.filter_valid_spells(
        layers.validate_spells(Inputs(spark, data_dir).raw, rules)
    )
    flagged_df = cleaning.flag_los_mismatch(cleaning.recompute_los(valid_df))
    return flagged_df.selectExpr(
        "encounter_id", "admission_date", "discharge_date", *_LOS_AUDIT_COLUMNS
    )


def admission_conflict_audit(
    spark: SparkSession, data_dir: str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compare each valid row's source admission flag with the value derived from its encounter type."""
    return _load_valid_rows(spark, data_dir, rules).select(
        "encounter_id",
        "encounter_type",
        "source_is_admitted",
        "is_admitted",
        "is_admitted_inconsistent_flag",
    )


def text_feed_rule_audit(
    spark: SparkSession, data_dir: str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Run the length-of-stay and admission checks on the feed, which sends every column as a string."""
    inputs = Inputs(spark, data_dir, rules)
    audited_df = layers.audit_rows(
        inputs.table("encounter_feed").filter(~is_void()), inputs.dictionaries, rules
    )
    audit_cols = (
        *_LOS_AUDIT_COLUMNS,
        "source_is_admitted",
        "is_admitted_inconsistent_flag",
    )
    return (
        cleaning.filter_valid_spells(audited_df)
        .selectExpr("message_id", *audit_cols)
        .distinct()
    )


def duplicate_row_flags(
    spark: SparkSession, data_dir: str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Rank each valid row within its duplicate group."""
    ranked_df = identity.flag_duplicates(
        _load_traced_rows(spark, data_dir, rules).filter("is_valid")
    )
    return ranked_df.select(ROW_ID, "duplicate_rank", "set_size", "duplicate_row_flag")


def synthetic_id_audit(
    spark: SparkSession, data_dir: str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Report whether each silver row has a synthetic encounter ID, with the fields used to generate it."""
    return stages.audit_ids(_load_traced_rows(spark, data_dir, rules)).select(
        ROW_ID,
        "encounter_id",
        "patient_id",
        "encounter_date",
        "encounter_id_was_synthetic_flag",
        "seq_for_patient_day",
        "cnt_for_patient_day",
    )


def row_lineage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Publish a lineage table with the processing outcome of every raw row."""
    lineage_df = stages.trace_lineage(_load_traced_rows(spark, data_dir, rules), rules)
    return publish_table(
        lineage_df, f"{resolve_output_dir(spark, out_dir)}/row_lineage"
    )


def quality_funnel(
    spark: SparkSession, data_dir: str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count the rows remaining after each cleaning step."""
    return quality.quality_funnel(
        Inputs(spark, data_dir, rules).audited(), rules.period
    )


def defects_by_month(
    spark: SparkSession, data_dir: str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count source defects by type and month to detect outages and data drift."""
    return quality.count_defects_by_month(Inputs(spark, data_dir, rules).audited())


def cleaning_effect_on_kpis(
    spark: SparkSession, data_dir: str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compare the headline KPIs before and after cleaning."""
    inputs = Inputs(spark, data_dir, rules)
    audited_df = layers.audit_rows(
        inputs.raw.withColumn("stated_flag", col("is_admitted")),
        inputs.dictionaries,
        rules,
    )
    return quality.measure_cleaning_impact(
        audited_df, col("stated_flag").try_cast("boolean"), rules.period
    )


def gold_rule_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Publish the gold table, then count the published rows that violate each data contract rule."""
    inputs = Inputs(spark, data_dir, rules)
    published_df = publish_table(
        inputs.gold(), f"{resolve_output_dir(spark, out_dir)}/{GOLD_TABLE}"
    )
    return quality.check_contract(published_df, inputs.dictionaries, rules)


def encounter_id_conflicts(
    spark: SparkSession, data_dir: str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Find encounter IDs that are still shared by multiple silver rows."""
    silver_df = materialize(
        layers.resolve_encounters(Inputs(spark, data_dir, rules).cleaned())
    )
    return quality.find_id_conflicts(silver_df, made_up=isnotnull(layers.SOURCE_ORDER))


def missed_duplicates(
    spark: SparkSession, data_dir: str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Find duplicates that deduplication missed only because their encounter ID was missing."""
    silver_df = layers.resolve_encounters(Inputs(spark, data_dir, rules).cleaned())
    return quality.find_missed_duplicates(
        silver_df, made_up=isnotnull(layers.SOURCE_ORDER)
    )


def audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 0, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Draw a reproducible sample of gold rows for manual review, oversampling high-severity encounters."""
    return draw_audit_sample(Inputs(spark, data_dir, rules).gold(), seed)
