from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.tables import encounter, create_df
from wardflow.config import Period, Rules
from wardflow.jobs.kpis import kpi_results_publish
from wardflow.operators import kpis
from wardflow.operators.reconcile import reconcile_kpis
from wardflow.plans import layers
from wardflow.plans.publishing import write_yearly_kpis

KPI_SCHEMA = "kpi_name string, kpi_value string, kpi_key string"


def build_silver_df(spark, rows):
    return layers.deduplicate_encounters(
        layers.clean_rows(create_df(spark, "raw_encounters", rows))
    )


def build_gold_df(spark, rows):
    return layers.to_gold(build_silver_df(spark, rows))


def test_empty_gold_returns_seven_kpi_rows(spark):
    null_kpis = [(f"kpi_{number}", None, None) for number in (2, 3, 4, 5, 6, 10)]
    assert_same_rows(
        kpis.kpi_results(build_gold_df(spark, [])), [("kpi_1", "0", None), *null_kpis]
    )


def test_only_stay_kpis_are_null_without_admissions(spark):
    results = {
        row.kpi_name: row.kpi_value
        for row in kpis.kpi_results(
            build_gold_df(spark, [encounter(kind="Emergency")])
        ).collect()
    }
    non_null_kpis = {
        "kpi_1": "1",
        "kpi_2": "0.0",
        "kpi_5": "0.0",
        "kpi_6": "1.0",
        "kpi_8": "1.0",
        "kpi_9": "1",
    }
    assert results == non_null_kpis | dict.fromkeys(["kpi_3", "kpi_4", "kpi_10"])


def test_ties_are_broken_by_name_in_code_point_order(spark):
    labels = [
        ("surgery", "cva"),
        ("icu", "chest pain"),
        ("paeds", "copd"),
        ("t&o", "diabetes"),
    ]
    gold_df = build_gold_df(
        spark,
        [
            encounter(department=department, diagnosis=diagnosis)
            for department, diagnosis in labels
        ],
    )
    assert_same_rows(
        kpis.kpi_results(gold_df).filter("kpi_key IS NOT NULL").drop("kpi_value"),
        [
            ("kpi_7", "ICU"),
            ("kpi_8", "ICU"),
            ("kpi_9", "COPD"),
            ("kpi_9", "Chest_Pain"),
            ("kpi_9", "Diabetes"),
        ],
    )


def test_departments_are_ranked_by_unrounded_mean(spark):
    rows = [
        encounter(
            f"E{i}", discharged="02-03-2025" if i == 0 else None, department=department
        )
        for department, stay_count in (("ICU", 101), ("Surgery", 100))
        for i in range(stay_count)
    ]
    assert_same_rows(
        kpis.kpi_top_los_department(build_gold_df(spark, rows)),
        [("kpi_7", "0.01", "Surgery")],
    )


def test_readmission_rate_treats_null_patient_ids_as_one_patient(spark):
    rows = [
        encounter("E1", None, "01-03-2025"),
        encounter("E2", None, "09-03-2025"),
        encounter("E3", None, "09-03-2025"),
    ]
    assert_same_rows(
        kpis.kpi_readmission_rate(build_gold_df(spark, rows)),
        [("kpi_10", "0.666667", None)],
    )


def test_rejects_inverted_ranges():
    with pytest.raises(ValueError, match="period ends"):
        Period(date(2025, 2, 1), date(2025, 1, 1))
    with pytest.raises(ValueError, match="readmission gap ends"):
        Rules(readmission_min_days=7, readmission_max_days=6)


def test_publish_exports_csv_and_rerun_replaces_table_and_views(
    spark, small_dir, empty_dir, tmp_path
):
    first_run_rows = kpi_results_publish(spark, small_dir, str(tmp_path)).collect()
    assert spark.table("kpi_9").count() == 3
    (export_path,) = Path(tmp_path, "kpi_results/export/v1").glob("*.csv")
    assert_same_rows(
        spark.read.csv(str(export_path), header=True).select(*kpis.KPI_COLUMNS),
        first_run_rows,
    )

    kpi_results_publish(spark, empty_dir, str(tmp_path))
    assert spark.table("kpi_results").count() == 7
    assert_same_rows(spark.table("kpi_1"), [("kpi_1", "0", None)])


def test_recomputing_selected_years_preserves_other_years(spark, tmp_path):
    def write_and_get_totals(admission_dates, years=None):
        silver_df = build_silver_df(
            spark,
            [encounter(f"E{i}", admitted=day) for i, day in enumerate(admission_dates)],
        )
        stored_df = write_yearly_kpis(silver_df, str(tmp_path), years=years)
        return stored_df.filter("kpi_name = 'kpi_1'").select(
            "encounter_year", "kpi_value"
        )

    assert_same_rows(
        write_and_get_totals(["1-1-2023", "1-1-2024", "1-1-2025"]),
        [(2023, "1"), (2024, "1"), (2025, "1")],
    )
    assert_same_rows(
        write_and_get_totals(["1-1-2024"] * 5 + ["1-1-2025"] * 2, years=[2023, 2025]),
        [(2024, "1"), (2025, "2")],
    )


def test_reconciliation_uses_exact_decimal_arithmetic(spark):
    expected_statuses = {
        "0.303": "match",
        " +0.297 ": "match",
        "0.303" + "0" * 50: "match",
        "0.303" + "0" * 50 + "1": "off",
        "0.296" + "9" * 50: "off",
        "9" * 50: "off",
        "30%": "not_comparable",
        ".3": "not_comparable",
    }
    computed_df = create_df(
        spark, KPI_SCHEMA, [("kpi_2", "0.3", None), ("kpi_8", "0.5", "ICU")]
    )
    entries = [
        (entry_id, 1, "kpi_2", value, None)
        for entry_id, value in enumerate(expected_statuses)
    ]
    reported_df = create_df(
        spark, "reported_kpis", [*entries, (99, 1, "kpi_8", "0.5", "icu")]
    )
    reconciled_df = reconcile_kpis(computed_df, reported_df).select(
        "entry_id", "status"
    )
    assert_same_rows(
        reconciled_df,
        [*enumerate(expected_statuses.values()), (99, "unexpected"), (None, "missing")],
    )
    assert (
        reconcile_kpis(computed_df, reported_df, tolerance=0.02)
        .filter("status = 'match'")
        .count()
        == 5
    )
    with pytest.raises(ValueError, match="tolerance"):
        reconcile_kpis(computed_df, reported_df, tolerance=-1)
