"""Tests for streaming jobs with out-of-order data, restarts between batches and mid-batch failures."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import (
    create_arrow_table,
    encounter,
    create_df,
    corrupt_partitions,
    stop_before_publishing,
    write_tables,
)
from wardflow.jobs import sql
from wardflow.jobs.catalog import STREAM_JOBS
from wardflow.operators.kpis import kpi_results
from wardflow.plans import layers
from wardflow.plans.continuous import IncrementalWarehouse
from wardflow.schemas import GOLD_COLUMNS
from wardflow.sources.extract import read_stream
from wardflow.sources.store import Table, append_batch_if_absent


def timestamp_at(hours: float) -> datetime:
    return datetime(2025, 4, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that lands rows, restarts the job, processes all available input and reads the output."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_job(job_name, rows=None):
        source_table, build_job = STREAM_JOBS[job_name]
        if rows is not None:
            pq.write_table(
                create_arrow_table(source_table, rows),
                landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
            )
        job = build_job(
            read_stream(spark, str(landing_dir), source_table), f"{tmp_path}/out"
        )
        job.catch_up()
        return job.read()

    return run_job


def test_bronze_deduplicates_redeliveries_but_keeps_identical_payloads(deliver):
    first_message = (1, timestamp_at(-0.5), "add", *encounter())
    second_message = (2, timestamp_at(0), "add", *encounter())
    deliver("stream_bronze_ingest", [second_message, second_message])
    result_df = deliver("stream_bronze_ingest", [first_message, second_message])
    assert_same_rows(
        result_df,
        [(*first_message, date(2025, 3, 1)), (*second_message, date(2025, 4, 1))],
    )


def test_stale_message_does_not_overwrite_or_undelete_encounter(deliver):
    def send_messages(*messages):
        rows = [
            (message_id, timestamp_at(hour), message_type, *encounter(encounter_id))
            for message_id, hour, message_type, encounter_id in messages
        ]
        return deliver("stream_encounter_upsert", rows).select(
            "encounter_id", "message_id"
        )

    assert_same_rows(
        send_messages((1, 1, "add", "E1"), (2, 5, "amend", "E2"), (3, 1, "add", " ")),
        [("e1", 1), ("e2", 2)],
    )
    assert_same_rows(
        send_messages((5, 3, "void", "e1 "), (6, 4, "amend", "E2")), [("e2", 2)]
    )
    assert_same_rows(
        send_messages((4, 3, "amend", "E1"), (7, 5, "amend", "E2")), [("e2", 7)]
    )


def test_feed_monitor_is_idempotent_on_batch_replay(deliver):
    late_message = (1, timestamp_at(1), "add", *encounter(None, admitted="24-03-2025"))
    on_time_message = (2, timestamp_at(2), "add", *encounter(admitted="25-03-2025"))
    deliver("stream_feed_monitor", [late_message])
    with stop_before_publishing("feed_monitor", version=2):
        deliver(
            "stream_feed_monitor",
            [
                late_message,
                on_time_message,
                (3, timestamp_at(-1), "void", *encounter(admitted=None)),
            ],
        )
    assert_same_rows(
        deliver("stream_feed_monitor"),
        [
            (date(2025, 4, 1), "add", 3, 2, 1, 0, 1),
            (date(2025, 3, 31), "void", 1, 1, 0, 1, 0),
        ],
    )


def test_deduplicates_normalized_rows_and_quarantines_invalid_spells(
    spark, deliver, tmp_path
):
    invalid_spell = encounter("E9", discharged="01-01-2025")
    deliver(
        "stream_clean_dedup",
        [encounter("E1"), encounter(None, on="undated"), invalid_spell],
    )
    result_df = deliver(
        "stream_clean_dedup",
        [encounter("e1 ", kind="IN-PATIENT"), encounter("", on="?"), invalid_spell],
    )
    assert_same_rows(
        result_df.select("encounter_id", "encounter_date"),
        [("e1", date(2025, 3, 1)), (None, None)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantined_spells"),
        [(*invalid_spell, "discharge_before_admission")] * 2,
    )


def test_late_row_updates_kpis_for_its_encounter_date(deliver):
    stay = encounter("E1", discharged="04-03-2025", severity="crit")
    deliver(
        "stream_daily_kpis",
        [
            stay,
            encounter("E2", admitted="31-12-2025"),
            encounter("E3", admitted="01-01-2026"),
        ],
    )
    assert_same_rows(
        deliver("stream_daily_kpis", [stay, encounter("E4", kind="Emergency")]),
        [
            (date(2025, 3, 1), "Surgery", 2, 1, 1, 1, 3),
            (date(2025, 12, 31), "Surgery", 1, 1, 0, 0, 0),
        ],
    )


def test_late_stays_create_update_and_retract_alerts(deliver):
    job_name = "stream_readmission_alerts"
    readmission_date = date(2025, 6, 20)
    assert_same_rows(deliver(job_name, [encounter("E1", admitted="20-06-2025")]), [])
    with stop_before_publishing("readmission_alerts", version=2):
        deliver(
            job_name,
            [
                encounter("E2", admitted="01-06-2025"),
                encounter("E1", admitted="20-06-2025"),
            ],
        )
    assert_same_rows(deliver(job_name), [("p1", readmission_date, 1, 19)])
    intermediate_alert = ("p1", date(2025, 6, 5), 1, 4)
    assert_same_rows(
        deliver(job_name, [encounter("E3", "P1", "05-06-2025", "18-06-2025")]),
        [intermediate_alert, ("p1", readmission_date, 1, 2)],
    )
    assert_same_rows(
        deliver(job_name, [encounter("E4", "P1", "10-06-2025", "25-06-2025")]),
        [intermediate_alert],
    )


def test_writes_only_changed_alerts(spark, deliver, tmp_path):
    job_name = "stream_readmission_alerts"
    deliver(
        job_name,
        [
            encounter("E1", admitted="01-06-2025"),
            encounter("E2", admitted="05-06-2025"),
            encounter("E3", "P2"),
        ],
    )
    deliver(job_name, [encounter("E4", admitted="01-11-2025")])
    changelog_df = Table(spark, f"{tmp_path}/out/readmission_alerts").read()
    assert_same_rows(
        changelog_df.select("patient_id", "admission_date", "_deleted"),
        [("p1", date(2025, 6, 5), False)],
    )


def test_single_row_batch_prunes_other_months_and_patient_buckets(
    spark, deliver, tmp_path
):
    deliver("stream_kpi_results", [encounter(f"E{i}", f"P{i}") for i in range(9)])
    warehouse = IncrementalWarehouse(spark, f"{tmp_path}/out")
    history_table = warehouse.histories.table
    patient_bucket = history_table.read().filter("patient_id = 'p1'").first().bucket
    corrupt_partitions(
        history_table,
        [
            folder
            for folder in history_table.version().folders
            if not folder.endswith(f"={patient_bucket}")
        ],
    )
    for table in (warehouse.silver.table, warehouse.gold):
        corrupt_partitions(table, table.version().folders)

    kpis_df = deliver("stream_kpi_results", [encounter("E9", "P1", "27-02-2025")])
    assert_same_rows(
        kpis_df.filter("kpi_name IN ('kpi_1', 'kpi_10')"),
        [("kpi_1", "10", None), ("kpi_10", "0.1", None)],
    )


def test_late_events_prune_intervening_week_partitions(spark, deliver, tmp_path):
    job_name = "stream_arrival_outcomes"
    hours_per_month = 24 * 30
    deliver(
        job_name,
        [
            (i, "E1", "arrival", timestamp_at(i * hours_per_month), None)
            for i in range(3)
        ],
    )
    event_log = Table(spark, f"{tmp_path}/out/arrival_outcomes.events")
    corrupt_partitions(event_log, sorted(event_log.version().folders)[1:2])
    result_df = deliver(
        job_name,
        [
            (3, "E1", "departure", timestamp_at(1), None),
            (4, "E1", "admission", timestamp_at(2 * hours_per_month), None),
        ],
    )
    assert_same_rows(
        result_df.select("event_id", "outcome"),
        [(0, "departure"), (1, "unresolved"), (2, "admission")],
    )


@pytest.mark.parametrize(
    "stopped_at", ["gold_encounters_final", "kpi_tallies", "kpi_results"]
)
def test_all_layers_match_full_rebuild_after_mid_batch_failure(
    spark, deliver, tmp_path, stopped_at
):
    rows = generate_edge_case_tables()["raw_encounters"]
    partial_dir, full_dir = (
        write_tables(tmp_path / name, raw_encounters=subset)
        for name, subset in (("a", rows[::2]), ("b", rows))
    )
    assert_matches_sql(
        deliver("stream_kpi_results", rows[::2]),
        partial_dir,
        sql.load_statement("kpi_results"),
    )
    with stop_before_publishing(stopped_at, version=2):
        deliver("stream_kpi_results", rows[1::2])

    assert_matches_sql(
        deliver("stream_kpi_results"), full_dir, sql.load_statement("kpi_results")
    )
    warehouse = IncrementalWarehouse(spark, f"{tmp_path}/out")
    assert_matches_sql(
        warehouse.silver.read(), full_dir, sql.load_statement("silver_build")
    )
    assert_matches_sql(
        warehouse.gold.read().select(*GOLD_COLUMNS),
        full_dir,
        sql.load_statement("gold_build"),
    )


def test_compaction_between_batches_does_not_lose_or_duplicate_rows(spark, tmp_path):
    batches = [
        [encounter("E1"), encounter(None)],
        [encounter("E2", admitted="09-03-2025")],
    ]
    batches.append([encounter(None, department="ICU"), encounter("E1")])
    warehouse = IncrementalWarehouse(spark, str(tmp_path), max_writes=1)
    raw_log = Table(spark, f"{tmp_path}/log")
    for batch_id, rows in enumerate(batches):
        batch_df = append_batch_if_absent(
            raw_log, create_df(spark, "raw_encounters", rows), batch_id, max_writes=1
        )
        warehouse.absorb(layers.clean_rows(batch_df), batch_id)

    assert len(raw_log.version().folders) == 1
    assert_same_rows(raw_log.read(), [row for rows in batches for row in rows])
    assert_same_rows(
        warehouse.kpis.read(), kpi_results(layers.build_gold(raw_log.read()))
    )


def test_late_event_with_earlier_timestamp_updates_arrival_outcome(deliver):
    def send_events(*events):
        rows = [
            (event_id, encounter_id, event_type, timestamp_at(hour), None)
            for event_id, encounter_id, event_type, hour in events
        ]
        return deliver("stream_arrival_outcomes", rows).select(
            "event_id", "outcome", "outcome_at"
        )

    assert_same_rows(
        send_events((1, "E1", "departure", 24), (2, "E2", "departure", 24.001)), []
    )
    arrivals = (
        (3, "e1", "Arrival", 0),
        (4, "E2", "arrival", 0),
        (5, "E1", "arrival", 24),
    )
    assert_same_rows(
        send_events(*arrivals),
        [
            (3, "departure", timestamp_at(24)),
            (4, "unresolved", None),
            (5, "departure", timestamp_at(24)),
        ],
    )
    assert_same_rows(
        send_events(
            arrivals[0],
            (6, "E1", "departure", 2),
            (7, "E1", "admission", 2),
            (8, "E2", "admission", -1),
        ),
        [
            (3, "admission", timestamp_at(2)),
            (4, "unresolved", None),
            (5, "departure", timestamp_at(24)),
        ],
    )


def test_event_counts_once_in_each_of_three_sliding_windows(deliver):
    arrival = (1, "E1", "arrival", timestamp_at(2), None)
    deliver(
        "stream_front_door_windows",
        [arrival, (2, None, "arrival", timestamp_at(2), None)],
    )
    result_df = deliver(
        "stream_front_door_windows",
        [arrival, (3, "E1", "departure", timestamp_at(1.99), "Home")],
    )
    counts_by_window = {-1: (0, 0, 1), 0: (1, 0, 1), 1: (1, 0, 1), 2: (1, 0, 0)}
    assert_same_rows(
        result_df,
        [
            (timestamp_at(start), timestamp_at(start + 3), *counts)
            for start, counts in counts_by_window.items()
        ],
    )
