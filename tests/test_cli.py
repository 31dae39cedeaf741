from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql
from tests.tables import create_arrow_table, encounter, create_df
from wardflow import cli
from wardflow.jobs import sql
from wardflow.plans.refresh import Warehouse
from wardflow.sources.extract import write_csv


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_jobs_with_descriptions(capsys):
    cli.main(["list"])
    job_descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"silver_build", "stream_kpi_results"} <= job_descriptions.keys()


def test_run_loads_rules_from_json_file(spark, small_dir, tmp_path):
    rules = {
        "period": ["2024-04-01", "2025-04-01"],
        "admitted_types": ["Inpatient"],
        "high_acuity_levels": ["Critical"],
        "readmission_min_days": 1,
        "readmission_max_days": 28,
        "top_diagnoses": 5,
    }
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    cli.main(
        [
            "run",
            "kpi_results",
            "--data",
            small_dir,
            "--rules",
            f"{tmp_path}/rules.json",
            "--save",
            f"{tmp_path}/kpis",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/kpis"),
        small_dir,
        sql.load_statement("kpis_with_custom_rules"),
    )


def test_run_rejects_option_unsupported_by_job(small_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "run",
                "raw_peek",
                "--data",
                small_dir,
                "--period",
                "2024-01-01",
                "2025-01-01",
            ]
        )
    assert "raw_peek has no use for: rules" in capsys.readouterr().err


def test_refresh_from_csv_with_custom_period(spark, tmp_path):
    write_csv(
        create_df(
            spark,
            "raw_encounters",
            [encounter("E1"), encounter("E2", admitted="1-1-2024")],
        ),
        f"{tmp_path}/in",
    )
    period_args = ["--period", "2024-01-01", "2025-01-01"]
    cli.main(
        [
            "refresh",
            "--source",
            f"{tmp_path}/in",
            "--kind",
            "csv",
            "--out",
            f"{tmp_path}/out",
            *period_args,
        ]
    )
    assert [
        row.encounter_id
        for row in Warehouse(spark, f"{tmp_path}/out").read("gold").collect()
    ] == ["e2"]


def test_stream_processes_backlog_one_file_per_batch(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for i in range(2):
        pq.write_table(
            create_arrow_table("raw_encounters", [encounter("E0"), encounter(f"E{i}")]),
            tmp_path / f"in/{i}",
        )
    cli.main(
        [
            "stream",
            "stream_clean_dedup",
            "--landing",
            f"{tmp_path}/in",
            "--out",
            str(tmp_path),
            "--files-per-batch",
            "1",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/cleaned_encounters").count() == 2
