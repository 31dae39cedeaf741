from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.tables import encounter, create_df, write_tables
from wardflow.config import STANDARD_DICTIONARIES, Period, Rules
from wardflow.jobs import kpis, publishing, reports
from wardflow.jobs.inputs import Inputs, SilverBackedDataDir
from wardflow.plans.changes import apply_deliveries
from wardflow.plans.refresh import write_layers
from wardflow.sources.extract import hash_file_listing

ROWS = [
    encounter("E1", discharged="04-03-2025"),
    encounter("E2", admitted="01-03-2024"),
    encounter(None, on="never"),
]


def get_table_versions(warehouse):
    return [table.version().number for table in warehouse.tables.values()]


def test_restart_resumes_run_and_rerun_is_idempotent(spark, tmp_path):
    raw_df = create_df(spark, "raw_encounters", ROWS)
    partial_warehouse = write_layers(raw_df, str(tmp_path), stop_after="silver")
    assert (
        get_table_versions(partial_warehouse),
        partial_warehouse.finished_runs(),
    ) == ([1, 1, 0, 0], [])

    write_layers(raw_df, str(tmp_path))
    warehouse = write_layers(
        create_df(spark, "raw_encounters", ROWS[::-1]), str(tmp_path)
    )
    assert get_table_versions(warehouse) == [1, 1, 1, 1]
    assert_same_rows(warehouse.read("bronze"), ROWS)
    assert_same_rows(
        warehouse.describe(),
        [
            ("bronze", None, 3, None),
            ("silver", 2024, 1, 0),
            ("silver", 2025, 1, 3),
            ("silver", None, 1, 0),
            ("gold", 2025, 1, 3),
            ("kpi_results", None, 10, None),
        ],
    )


def test_delivery_merged_before_resume_is_kept_but_excluded_from_run(spark, tmp_path):
    raw_df = create_df(spark, "raw_encounters", ROWS)
    partial_warehouse = write_layers(raw_df, str(tmp_path), stop_after="silver")
    apply_deliveries(
        partial_warehouse.silver,
        {"late": create_df(spark, "raw_encounters", [encounter("E7")])},
    )
    warehouse = write_layers(raw_df, str(tmp_path))

    (run,) = warehouse.finished_runs()
    assert warehouse.read("silver").count() == 4
    assert [warehouse.read(layer, run).count() for layer in ("silver", "gold")] == [
        3,
        1,
    ]


def test_changed_inputs_rebuild_stale_layers_and_keep_earlier_runs_readable(
    spark, tmp_path
):
    write_layers(create_df(spark, "raw_encounters", ROWS), str(tmp_path))
    write_layers(
        create_df(spark, "raw_encounters", ROWS[:1]), str(tmp_path), stop_after="silver"
    )
    warehouse = write_layers(
        create_df(spark, "raw_encounters", ROWS),
        str(tmp_path),
        rules=Rules(Period.year(2024)),
    )

    first_run, last_run = warehouse.finished_runs()
    assert warehouse.read("silver").count() == 3
    assert_same_rows(warehouse.read("gold", last_run).select("encounter_id"), [("e2",)])
    assert_same_rows(
        warehouse.read("gold", first_run).select("encounter_id"), [("e1",)]
    )


def test_reports_run_from_stored_silver_without_extract(spark, awkward_dir, tmp_path):
    warehouse = write_layers(
        Inputs(spark, awkward_dir).raw, str(tmp_path), stop_after="silver"
    )
    for job in (kpis.kpi_results, reports.daily_bed_census):
        result_df = job(
            spark,
            SilverBackedDataDir(str(tmp_path), warehouse.silver.table.path),
            kpis.FINANCIAL_YEAR_RULES,
        )
        assert_same_rows(result_df, job(spark, awkward_dir, kpis.FINANCIAL_YEAR_RULES))


def test_jobs_read_extract_instead_of_stale_silver_in_data_dir(spark, tmp_path):
    write_layers(create_df(spark, "raw_encounters", [encounter("E1")]), str(tmp_path))
    data_dir = write_tables(
        tmp_path,
        raw_encounters=[encounter(encounter_id) for encounter_id in ("E1", "E2", "E3")],
    )
    assert publishing.gold_build(spark, data_dir, data_dir).count() == 3
    assert (
        kpis.kpi_results_publish(spark, data_dir, data_dir)
        .filter("kpi_name = 'kpi_1'")
        .first()
        .kpi_value
        == "3"
    )


def test_sql_table_names_resolve_to_latest_layers_after_rerun(spark, tmp_path):
    for rows, expected_counts in (
        (ROWS, [3, 1]),
        ([encounter("E8"), encounter("E9")], [2, 2]),
    ):
        data_dir = write_tables(tmp_path / f"data{len(rows)}", raw_encounters=rows)
        job_dfs = [
            job(spark, data_dir, str(tmp_path))
            for job in (publishing.silver_build, publishing.gold_build)
        ]
        sql_dfs = [
            spark.sql(f"SELECT * FROM {layer}_encounters_final")
            for layer in ("silver", "gold")
        ]
        assert [(df.dtypes, df.count()) for df in sql_dfs] == [
            (df.dtypes, n) for df, n in zip(job_dfs, expected_counts)
        ]


def test_unchanged_source_files_are_not_reread(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", raw_encounters=ROWS)
    output_dir = f"{tmp_path}/out"
    raw_df = Inputs(spark, data_dir).raw
    listing_hash = hash_file_listing(spark, f"{data_dir}/raw_encounters.parquet")
    write_layers(raw_df, output_dir, stop_after="bronze", source_stamp=listing_hash)
    unreadable_df = raw_df.filter("raise_error('the extract was read') IS NULL")
    assert (
        write_layers(
            unreadable_df,
            output_dir,
            rules=Rules(Period.year(2024)),
            source_stamp=listing_hash,
        )
        .read("gold")
        .count()
        == 1
    )

    write_tables(tmp_path / "data", raw_encounters=ROWS[:1])
    assert (
        publishing.full_refresh(spark, data_dir, output_dir)
        .filter("layer = 'bronze'")
        .first()
        .row_count
        == 1
    )


def test_rejects_invalid_inputs_before_writing(spark, tmp_path):
    raw_df = create_df(spark, "raw_encounters", ROWS)
    duplicate_keys_df = create_df(
        spark,
        "raw_value string, canonical_value string",
        [("icu", "ICU"), ("icu", "Surgery")],
    )
    with pytest.raises(ValueError, match="patient_id"):
        write_layers(raw_df.drop("patient_id"), str(tmp_path))
    with pytest.raises(ValueError, match="spelling twice"):
        write_layers(
            raw_df,
            str(tmp_path),
            STANDARD_DICTIONARIES | {"department": duplicate_keys_df},
        )
    assert not list(tmp_path.iterdir())
