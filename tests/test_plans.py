"""Test executed query plans for scans, shuffles and hot key handling."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import (
    count,
    count_distinct,
    quarter,
    spark_partition_id,
    xxhash64,
)

from tests.compare import assert_same_rows
from tests.tables import encounter, create_df, settings, write_tables
from wardflow.analytics.departments import CUBE_DIMENSIONS, build_dashboard_cube
from wardflow.config import Period
from wardflow.jobs.catalog import BATCH_JOBS
from wardflow.jobs.inputs import Inputs
from wardflow.operators.joins import lookup_join
from wardflow.operators.labels import map_categories
from wardflow.operators.readmissions import flag_readmissions
from wardflow.plans import layers
from wardflow.plans.changes import build_corrected_extract
from wardflow.plans.stored import SilverTable
from wardflow.schemas import RAW_COLUMNS

# Lower the thresholds so that a few megabytes of data behave like a table too large to broadcast.
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


@pytest.fixture
def executed_plan(capsys):
    def get_executed_plan(df) -> str:
        # Spark truncates a scan's filters to 100 characters, and column IDs get longer over the life of a session.
        with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.collect()
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        ("kpi_results", 1),
        ("quality_funnel", 1),
        ("profile_extract", 1),
        ("daily_bed_census", 1),
        ("rolling_demand", 1),
        ("emergency_conversion", 1),
        ("build_silver", 1),
        ("build_gold", 1),
        ("readmission_flags", 1),
    ],
)
def test_jobs_avoid_redundant_extract_scans(
    spark, small_dir, executed_plan, job, scans
):
    plan = executed_plan(BATCH_JOBS[job](spark, small_dir))
    assert plan.count("FileScan parquet") == scans
    assert not re.search("Python|CartesianProduct|BroadcastNestedLoopJoin", plan)


def test_rows_with_source_id_shuffle_once_and_gold_avoids_single_partition(
    spark, small_dir, executed_plan
):
    inputs = Inputs(spark, small_dir)
    assert (
        executed_plan(layers.get_encounters_with_source_id(inputs.cleaned())).count(
            "Exchange"
        )
        == 1
    )
    assert "SinglePartition" not in executed_plan(inputs.gold())


def test_filters_do_not_reparse_dates(spark, small_dir, executed_plan):
    filters = [
        line
        for line in executed_plan(Inputs(spark, small_dir).gold()).splitlines()
        if " Filter " in line
    ]
    assert filters and not any("RLIKE" in line for line in filters)


def test_read_period_prunes_partitions_and_columns(
    spark, small_dir, executed_plan, tmp_path
):
    silver_table = SilverTable(spark, str(tmp_path))
    silver_table.rebuild(Inputs(spark, small_dir).cleaned())
    plan = executed_plan(
        silver_table.read_period(Period.year(2025)).select("department")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*encounter_year#\d+ >= 2025", plan)
    assert "ReadSchema: struct<encounter_date:date,department:string>" in plan


def test_cube_avoids_grouping_by_patient_per_cell_and_materialization(
    spark, executed_plan, tmp_path
):
    plan = executed_plan(
        BATCH_JOBS["kpi_cube"](
            spark, write_tables(tmp_path, raw_encounters=[encounter()])
        )
    )
    grouping_keys = re.findall(r"Aggregate\(keys?=\[([^\]]*)", plan)
    assert grouping_keys and not any(
        "patient_id" in keys and "encounter_quarter" in keys for keys in grouping_keys
    )
    assert plan.count("FileScan parquet") == 1
    assert "ExistingRDD" not in plan


def test_cube_counts_hot_patient_once_per_subtotal(spark):
    gold_df = spark.range(0, 12_000, numPartitions=4).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'desk' WHEN id % 11 > 0 THEN string(id % 1009) END AS patient_id",
        "date_add(DATE '2025-01-01', int(id % 365)) AS encounter_date",
        "nullif(string(id % 199), '0') AS department",
        "string(id % 3) AS encounter_type",
        "string(id % 7) AS severity_level",
        "encounter_date AS admission_date",
        "encounter_date AS discharge_date",
        "0 AS length_of_stay_days",
        "1 AS is_admitted",
    )
    reference_cube = gold_df.withColumn(
        "encounter_quarter", quarter("encounter_date")
    ).cube(*CUBE_DIMENSIONS)
    assert_same_rows(
        build_dashboard_cube(gold_df).select(
            *CUBE_DIMENSIONS, "encounters", "patients"
        ),
        reference_cube.agg(count("*"), count_distinct("patient_id")),
    )


def largest_partition_share(df) -> float:
    partition_sizes = Counter(
        partition
        for partition, _ in df.select(
            spark_partition_id(), xxhash64(*df.columns)
        ).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def stays_with_a_hot_patient(spark):
    """Return skewed stays where half of the rows belong to one patient and have identical dates."""
    return spark.range(0, 100_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS encounter_id",
        "if(id % 2 = 0, 'desk', string(id)) AS patient_id",
        "DATE '2025-03-18' AS admission_date",
        "DATE '2025-03-18' AS discharge_date",
        "1 AS is_admitted",
    )


def test_lookup_join_splits_hot_key_when_joined_to_own_aggregate(
    spark, stays_with_a_hot_patient
):
    stays_df = stays_with_a_hot_patient
    with settings(spark, CLUSTER_LIKE_CONF):
        assert (
            largest_partition_share(
                lookup_join(
                    stays_df, stays_df.groupBy("patient_id").count(), ["patient_id"]
                )
            )
            < 0.15
        )


def test_flag_readmissions_distributes_hot_patient_across_partitions(
    spark, stays_with_a_hot_patient
):
    with settings(spark, CLUSTER_LIKE_CONF):
        flagged_df = flag_readmissions(stays_with_a_hot_patient)
        assert largest_partition_share(flagged_df) < 0.15
        assert flagged_df.filter("is_30d_readmission = 1").count() == 49_999


def test_flag_readmissions_distributes_null_ids_across_partitions(spark):
    stays_df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, NULL, string(id)) AS encounter_id",
        "if(id % 2 = 0, NULL, string(id)) AS patient_id",
        "date_add(DATE '2025-01-01', int(id % 365)) AS admission_date",
        "admission_date AS discharge_date",
        "1 AS is_admitted",
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        flagged_df = flag_readmissions(stays_df)
        assert largest_partition_share(flagged_df) < 0.15
        assert flagged_df.filter("is_30d_readmission = 1").count() == 49_999


def test_rows_without_encounter_id_bypass_correction_join(spark):
    filler_columns = [f"'x' AS {name}" for name in RAW_COLUMNS[1:]]
    raw_df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, ' ', string(id)) AS encounter_id", *filler_columns
    )
    feed_df = create_df(
        spark,
        "encounter_feed",
        [(1, datetime(2026, 1, 1, tzinfo=timezone.utc), "void", *encounter("1"))],
    )
    with settings(
        spark, CLUSTER_LIKE_CONF | {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        corrected_df = build_corrected_extract(raw_df, feed_df)
        assert (largest_partition_share(corrected_df) < 0.15, corrected_df.count()) == (
            True,
            19_999,
        )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1 << 20, True), (1 << 10, False)])
def test_large_dictionary_is_broadcast_only_within_size_limit(
    spark, executed_plan, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr("wardflow.operators.labels.MAX_BROADCAST_BYTES", limit)
    dictionary_df = spark.range(1000).selectExpr(
        "string(id) AS raw_value", "'ICU' AS canonical_value"
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        mapped_df = map_categories(
            spark.range(10).selectExpr("string(id) AS department"),
            "department",
            dictionary_df,
        )
        assert ("BroadcastHashJoin" in executed_plan(mapped_df)) == is_broadcast
