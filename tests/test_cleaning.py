"""Test the cleaning pipeline against hand-computed results and check its invariants."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql.functions import lit, rand

from tests.compare import assert_same_rows
from tests.tables import STANDARD_MAPPINGS, encounter, create_df
from wardflow.config import KNOWN_SPELLINGS, STANDARD_DICTIONARIES
from wardflow.jobs.inputs import Inputs
from wardflow.operators.kpis import kpi_results
from wardflow.operators.labels import load_dictionaries, map_categories
from wardflow.operators.quality import check_contract, quality_funnel
from wardflow.operators.readmissions import flag_readmissions
from wardflow.plans import layers
from wardflow.plans.stages import build_stages, register_stage_views
from wardflow.schemas import GOLD_TABLE, LABEL_COLUMNS, SILVER_TABLE
from wardflow.sources.extract import as_text

# Synthetic encounters; "~" represents null.
EXAMPLE = """
E1|P1|02-01-2025|01-01-2025|06-01-2025|Inpatient|Surgery|Infection|High|true|5
e1 |P1|02-01-2025|01-01-2025|06-01-2025|IN-PATIENT|general_surgery|infection|HIGH|true|9
E2|P1|05-02-2025|05-02-2025|07-02-2025|obs|gen_med|pnumonia|med|false|2
E3|P1|10-03-2025|10-03-2025|20-03-2025|Inpatient|ICU|cva|crit|true|3
E4|P1|15-03-2025|15-03-2025|16-03-2025|Inpatient|Cardiology|chest pain|Low|true|~
E5|P1|16-03-2025|16-03-2025|20-03-2025|Inpatient|Surgery|Infection|Low|true|4
~|P2|01-06-2025|01-06-2025|01-06-2025|emerg.|a & e|Chest_Pain|Low|false|0
~|P2|01-06-2025|01-06-2025|01-06-2025|emergancy|ae|misc|~|false|0
~|P2|01-06-2025|01-06-2025|01-06-2025|emerg.|a & e|Chest_Pain|Low|false|0
|P3|31-12-2025|31-12-2025|31-12-2025|out patient|radiology|gout| |true|0
E6|P3|31-12-2025|31-12-2025|31-12-2025|daycase|paeds|Other|Low|true|0
E7|P4|01-04-2025|01-04-2025|~|Outpatient|Cardiology|Other|Low|false|~
E8|P4|05-04-2025|05-04-2025|04-04-2025|Inpatient|Surgery|Other|Low|true|1
E9|P4|20-02-2025|20-02-2025|31-02-2025|Inpatient|Surgery|Other|Low|true|11
E10|P5|01-05-2025|~|03-05-2025|Inpatient|A&E|Infection|High|true|2
E11|P6|31-12-2024|28-12-2024|31-12-2024|Inpatient|Surgery|c.o.p.d|Low|true|3
E12|P6|01-01-2025|05-01-2025|08-01-2025|Inpatient|t&o|hip fracture|Medium|true|3
~|P7|2025-07-01|01-07-2025|01-07-2025|Emergency|A&E|Other|Low|false|0
E13|P7|01-01-2026|01-01-2026|01-01-2026|Emergency|A&E|Other|Low|false|0
"""


@pytest.fixture(scope="module")
def example(spark):
    rows = [
        [None if value == "~" else value for value in line.split("|")]
        for line in EXAMPLE.strip().splitlines()
    ]
    return create_df(
        spark,
        "raw_encounters",
        [(*row[:9], row[9] == "true", row[10] and int(row[10])) for row in rows],
    )


def ids(df):
    return sorted(row.encounter_id or "" for row in df.collect())


def test_quality_funnel_counts_rows_per_step(example):
    funnel_df = quality_funnel(layers.audit_rows(example)).select(
        "step_name", "records", "row_change"
    )
    assert_same_rows(
        funnel_df,
        [
            ("raw", 19, None),
            ("valid_spells", 16, -3),
            ("deduplicated", 14, -2),
            ("in_period", 11, -3),
        ],
    )


def test_rejected_rows_include_reason(example):
    assert_same_rows(
        layers.get_rejected_rows(example).select("encounter_id", "reason"),
        [
            ("E7", "missing_discharge"),
            ("E8", "discharge_before_admission"),
            ("E9", "unreadable_discharge"),
        ],
    )


def test_stage_views_expose_audit_flags(spark, example):
    register_stage_views(build_stages(example))
    assert ids(
        spark.sql("SELECT * FROM encounters_silver_los WHERE flag_los_mismatch = 1")
    ) == ["e1", "e3", "e4"]
    conflicts_df = spark.sql(
        "SELECT * FROM encounters_silver_is_admitted_clean WHERE is_admitted_inconsistent_flag = 1"
    )
    assert ids(conflicts_df) == ["", "e2"]
    assert ids(
        spark.sql(
            "SELECT * FROM encounters_silver_dedup_flagged WHERE duplicate_row_flag = 1"
        )
    ) == ["", "e1"]

    register_stage_views(build_stages(example.filter("patient_id = 'P4'")))
    assert spark.table("encounters_bronze_rowid").count() == 3


def test_generates_surrogate_ids_for_missing_encounter_ids(example):
    silver_df = layers.build_silver(example).filter(
        "encounter_id IS NULL OR encounter_id LIKE 'p%'"
    )
    assert_same_rows(
        silver_df.select("encounter_id", "primary_diagnosis"),
        [
            ("p22025060101", "Chest_Pain"),
            ("p22025060102", "Other"),
            ("p320251231", "Unknown_Diagnosis"),
            (None, "Other"),
        ],
    )


def test_flags_30_day_readmissions(example):
    assert_same_rows(
        flag_readmissions(layers.build_gold(example)).select(
            "encounter_id", "gap_days", "is_30d_readmission"
        ),
        [
            ("e1", None, 0),
            ("e2", 30, 1),
            ("e3", 31, 0),
            ("e4", -5, 0),
            ("e5", 0, 1),
            ("e12", None, 0),
        ],
    )


def test_kpis_match_hand_computed_values(example):
    assert_same_rows(
        kpi_results(layers.build_gold(example)),
        [
            ("kpi_1", "11", None),
            ("kpi_2", "0.636364", None),
            ("kpi_3", "4.167", None),
            ("kpi_4", "3.5", None),
            ("kpi_5", "0.272727", None),
            ("kpi_6", "0.181818", None),
            ("kpi_7", "10.0", "ICU"),
            ("kpi_8", "0.272727", "A&E"),
            ("kpi_9", "3", "Infection"),
            ("kpi_9", "2", "Chest_Pain"),
            ("kpi_9", "2", "Other"),
            ("kpi_10", "0.333333", None),
        ],
    )


def test_surrogate_id_suffix_is_truncated_to_two_digits(spark):
    label_combinations = itertools.islice(
        itertools.product(*[KNOWN_SPELLINGS[name] for name in LABEL_COLUMNS]), 100
    )
    rows = [
        encounter(None, kind=a, department=b, diagnosis=c, severity=d)
        for a, b, c, d in label_combinations
    ]
    suffixes = [
        surrogate_id.removeprefix("p120250301")
        for surrogate_id in ids(
            layers.build_silver(create_df(spark, "raw_encounters", rows))
        )
    ]
    assert suffixes == sorted(
        [f"{position:02d}" for position in range(1, 100)] + ["10"]
    )


def test_deduplicates_unmapped_labels_but_keeps_distinct_rows_with_same_id(spark):
    rows = [
        encounter(diagnosis="gout"),
        encounter(diagnosis="mumps"),
        encounter(diagnosis="cva"),
    ]
    silver_df = layers.build_silver(create_df(spark, "raw_encounters", rows))
    assert_same_rows(
        silver_df.select("encounter_id", "primary_diagnosis"),
        [("e1", "Unknown_Diagnosis"), ("e1", "Stroke")],
    )


def test_silver_is_invariant_to_partitioning_duplicates_types_and_extra_columns(
    spark, awkward_dir
):
    raw_df = Inputs(spark, awkward_dir).raw
    perturbed_df = (
        as_text(raw_df.union(raw_df))
        .repartition(5)
        .sortWithinPartitions(rand(3))
        .withColumn("ward", lit("w"))
    )
    assert_same_rows(layers.build_silver(perturbed_df), layers.build_silver(raw_df))


def test_staged_pipeline_produces_same_silver_and_gold_tables(spark, awkward_dir):
    raw_df = Inputs(spark, awkward_dir).raw
    stages = build_stages(raw_df)
    assert_same_rows(stages.pop(SILVER_TABLE), layers.build_silver(raw_df))
    assert_same_rows(stages.pop(GOLD_TABLE), layers.build_gold(raw_df))
    assert all("bronze_row_id" in stage_df.columns for stage_df in stages.values())


def test_missing_column_error_includes_column_name(example):
    with pytest.raises(ValueError, match="lacks the required column.*severity_level"):
        layers.build_silver(example.drop("severity_level"))


def test_standard_dictionaries_match_mapping_table(spark, small_dir):
    assert Inputs(spark, small_dir).dictionaries == STANDARD_DICTIONARIES


def test_large_dictionaries_fall_back_to_join_with_same_result(spark, example):
    lookup_dfs = load_dictionaries(
        create_df(spark, "label_mappings", STANDARD_MAPPINGS), max_inline=10
    )
    assert not any(isinstance(lookup, dict) for lookup in lookup_dfs.values())
    assert_same_rows(layers.audit_rows(example, lookup_dfs), layers.audit_rows(example))
    assert_same_rows(
        check_contract(layers.build_gold(example, lookup_dfs), lookup_dfs),
        check_contract(layers.build_gold(example)),
    )


@pytest.mark.parametrize("max_inline", [10, 500])
def test_load_dictionaries_rejects_duplicate_raw_values(spark, max_inline):
    mappings_df = create_df(
        spark, "label_mappings", [*STANDARD_MAPPINGS, ("department", "icu", "Surgery")]
    )
    with pytest.raises(ValueError, match="spelling twice.*icu"):
        load_dictionaries(mappings_df, max_inline)


def test_map_categories_rejects_duplicate_join_keys(spark, example):
    duplicate_mappings_df = create_df(
        spark, "raw_value string, canonical_value string", [("a", "A"), ("a", "A")]
    )
    with pytest.raises(ValueError, match="spelling twice"):
        map_categories(example, "department", duplicate_mappings_df)


def test_empty_dictionaries_map_all_labels_to_placeholders(spark, example):
    silver_df = layers.build_silver(
        example, load_dictionaries(create_df(spark, "label_mappings", []))
    )
    assert_same_rows(
        silver_df.select("department", "is_admitted").distinct(),
        [("Unknown_Department", 0)],
    )
