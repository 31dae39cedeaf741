"""Data-quality reports: what cleaning removed, what it missed, and whether gold meets its data contract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from wardflow.config import (
    PLACEHOLDERS,
    STANDARD_DICTIONARIES,
    STANDARD_RULES,
    Period,
    Rules,
)
from wardflow.functions.columns import flag, join_matching_names
from wardflow.functions.dates import in_period, month_start
from wardflow.functions.tallies import total
from wardflow.operators.cleaning import filter_period, is_valid_spell, stay_days
from wardflow.operators.joins import lookup_join
from wardflow.operators.labels import (
    MISSING_FLAGS,
    LabelMappings,
    build_identity_mapping,
    map_categories,
)
from wardflow.schemas import LABEL_COLUMNS, SILVER_COLUMNS

DETAIL_COLUMNS = SILVER_COLUMNS[1:]

# Gold allows placeholders in these two columns; an unknown encounter type or diagnosis violates the contract.
PLACEHOLDER_ALLOWED_COLUMNS = ("department", "severity_level")


def _group_duplicates(audited: DataFrame, **sum_exprs: Column) -> DataFrame:
    """Group audited rows that are identical after cleaning, with the group size as ``count``."""
    return audited.groupBy(*SILVER_COLUMNS, is_valid_spell().alias("valid")).agg(
        count("*").alias("count"),
        *[F.sum(value).alias(name) for name, value in sum_exprs.items()],
    )


def _sum_valid(value: Column | str) -> Column:
    return total(when(col("valid"), F.expr(value) if isinstance(value, str) else value))


def quality_funnel(
    audited: DataFrame, period: Period = STANDARD_RULES.period
) -> DataFrame:
    """Count the rows remaining after each cleaning step, in a single pass over the audited extract."""
    counts = _group_duplicates(audited).agg(
        total("count").alias("raw"),
        _sum_valid("count").alias("valid_spells"),
        _sum_valid("1").alias("deduplicated"),
        _sum_valid(flag(in_period("encounter_date", period))).alias("in_period"),
    )
    steps = counts.columns
    step_structs = [
        struct(
            lit(step_no).alias("step_no"),
            lit(step).alias("step_name"),
            col(step).alias("records"),
            F.expr(f"{step} - {prev_step} AS row_change"),
            F.expr(f"try_divide(100 * ({step} - raw), raw) AS pct_change_from_raw"),
        )
        for step_no, (prev_step, step) in enumerate(
            zip(["NULL", *steps], steps), start=1
        )
    ]
    return counts.select(inline(array(*step_structs)))


def count_defects_by_month(audited: DataFrame) -> DataFrame:
    """Count total rows, rejected rows and each defect type among valid rows, per encounter month."""
    defects = {
        "missing_ids": flag("encounter_id IS NULL"),
        "unknown_labels": greatest(*MISSING_FLAGS.values()),
        "los_mismatches": col("flag_los_mismatch"),
        "admission_conflicts": col("is_admitted_inconsistent_flag"),
    }
    return (
        _group_duplicates(audited, **defects)
        .groupBy(month_start("encounter_date").alias("month_start"))
        .agg(
            F.sum("count").alias("raw_rows"),
            (F.sum("count") - _sum_valid("count")).alias("rejected"),
            _sum_valid("count - 1").alias("duplicates"),
            *[_sum_valid(name).alias(name) for name in defects],
        )
    )


def measure_cleaning_impact(
    audited: DataFrame, source_admitted: Column, period: Period = STANDARD_RULES.period
) -> DataFrame:
    """Compare volume, admission rate and mean length of stay in the source, after validation and in gold."""
    source_los = when(source_admitted, col("source_los"))
    grouped = _group_duplicates(
        filter_period(audited, period=period),
        stated_admissions=flag(source_admitted),
        stated_stays=flag(source_los.isNotNull()),
        stated_days=source_los,
    ).withColumn("days", stay_days())

    def build_metrics(
        basis: str, encounters: Column, admitted: Column, stays: Column, days: Column
    ) -> Column:
        return struct(
            lit(basis).alias("basis"),
            encounters.alias("encounters"),
            admitted.alias("admitted"),
            try_divide(admitted, encounters).alias("admission_rate"),
            try_divide(days, stays).alias("mean_los"),
        )

    derived_exprs = ("1", "is_admitted", "int(days IS NOT NULL)", "days")
    metrics = array(
        build_metrics(
            "source",
            *map(total, ["count", "stated_admissions", "stated_stays", "stated_days"]),
        ),
        build_metrics(
            "validated", *[_sum_valid(f"count * {expr}") for expr in derived_exprs]
        ),
        build_metrics("gold", *map(_sum_valid, derived_exprs)),
    )
    return grouped.agg(metrics.alias("bases")).select(inline("bases"))


def check_contract(
    gold: DataFrame,
    dictionaries: LabelMappings = STANDARD_DICTIONARIES,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Count the gold rows that violate each data contract rule. Violations are only reported, not dropped or raised."""
    violations = {"null_id": isnull("encounter_id")}
    mapped = gold
    for label_col in LABEL_COLUMNS:
        mapped = map_categories(
            mapped,
            label_col,
            build_identity_mapping(dictionaries[label_col]),
            out=f"known_{label_col}",
        )
        violations[label_col] = isnull(f"known_{label_col}")
        if label_col in PLACEHOLDER_ALLOWED_COLUMNS:
            violations[label_col] &= ~col(label_col).eqNullSafe(PLACEHOLDERS[label_col])
    is_same_day = (
        flag("encounter_date = admission_date AND encounter_date = discharge_date") == 1
    )
    violations |= {
        "spell_order": F.expr("discharge_date < admission_date"),
        "admitted_dates": F.expr(
            "is_admitted = 1 AND (admission_date IS NULL OR discharge_date IS NULL)"
        ),
        "admitted_rule": ~col("is_admitted").eqNullSafe(
            flag(col("encounter_type").isin(*rules.admitted_types))
        ),
        "same_day": col("encounter_type").isin(*rules.same_day_types) & ~is_same_day,
    }
    row_flags = mapped.select(
        lit(1).alias("rows_checked"),
        *[flag(condition).alias(name) for name, condition in violations.items()],
    )
    duplicate_ids = (
        gold.groupBy("encounter_id")
        .count()
        .filter("encounter_id IS NOT NULL AND count > 1")
    )
    checks = row_flags.unionByName(
        duplicate_ids.selectExpr("count AS repeated_id"), allowMissingColumns=True
    )
    return (
        checks.agg(*[total(name).alias(name) for name in checks.columns])
        .unpivot(["rows_checked"], None, "rule_name", "violations")
        .selectExpr(
            "rule_name", "violations", "rows_checked", "violations = 0 AS passed"
        )
    )


def find_id_conflicts(silver: DataFrame, made_up: Column) -> DataFrame:
    """Find encounter IDs shared by multiple silver rows, and the columns in which those rows differ."""
    rows_with_id = silver.filter("encounter_id IS NOT NULL")
    duplicate_ids = (
        rows_with_id.groupBy("encounter_id")
        .count()
        .filter("count > 1")
        .select("encounter_id")
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    return (
        lookup_join(rows_with_id, duplicate_ids, ["encounter_id"], "left_semi")
        .groupBy("encounter_id")
        .agg(
            count("*").alias("row_count"),
            count_if(made_up).alias("synthetic_rows"),
            count_distinct("patient_id").alias("patients"),
            join_matching_names(
                {name: has_conflict(name) for name in DETAIL_COLUMNS}
            ).alias("differing_columns"),
        )
    )


def find_missed_duplicates(silver: DataFrame, made_up: Column) -> DataFrame:
    """Find silver rows with a synthetic ID (``made_up``) that match a row with a source ID on all other columns."""
    # Silver is deduplicated, so each group contains at most one synthetic ID.
    return (
        silver.filter("patient_id IS NOT NULL")
        .groupBy(*DETAIL_COLUMNS)
        .agg(
            bool_or(made_up).alias("lost_its_id"),
            F.min(when(made_up, col("encounter_id"))).alias("made_up_id"),
            count_if(~made_up).alias("twins"),
            F.min(when(~made_up, col("encounter_id"))).alias("twin_encounter_id"),
        )
        .filter("lost_its_id AND twins > 0")
        .selectExpr(
            "made_up_id AS encounter_id",
            "patient_id",
            "encounter_date",
            "twins",
            "twin_encounter_id",
        )
    )
