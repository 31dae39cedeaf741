"""Test deliveries, corrections and restatements for idempotency, out-of-order arrival and crash recovery."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import (
    encounter,
    create_df,
    corrupt_partitions,
    stop_before_publishing,
)
from wardflow.config import Period
from wardflow.jobs import sql
from wardflow.jobs.inputs import Inputs
from wardflow.operators.stewardship import validate_proposals, upsert_proposals
from wardflow.plans import changes, layers
from wardflow.plans.stored import SilverTable


def make_feed_message(message_id, month, operation, row):
    return (message_id, datetime(2026, month, 15, tzinfo=timezone.utc), operation, *row)


@pytest.fixture
def silver(spark, tmp_path):
    table = SilverTable(spark, f"{tmp_path}/silver")
    rows = [
        encounter("E1", admitted="01-03-2024"),
        encounter(None, admitted="01-03-2024"),
        encounter("E2"),
        encounter(None),
    ]
    table.rebuild(layers.clean_rows(create_df(spark, "raw_encounters", rows)))
    return table


def test_late_arriving_row_renumbers_surrogate_ids_and_replaces_one_partition(
    spark, silver
):
    partitions_before = set(silver.table.version().folders)
    late_df = create_df(
        spark,
        "raw_encounters",
        [encounter(None, department="ICU"), encounter("E2"), encounter("E3")],
    )
    for _ in range(2):
        silver.merge(layers.clean_rows(late_df))
        assert_same_rows(
            silver.read_period(Period.year(2025)).select("encounter_id", "department"),
            [
                ("e2", "Surgery"),
                ("e3", "Surgery"),
                ("p12025030101", "ICU"),
                ("p12025030102", "Surgery"),
            ],
        )
    (replaced_partition,) = partitions_before - set(silver.table.version().folders)
    assert replaced_partition.endswith(
        "encounter_year=2025/id_made_up=true/encounter_month=3"
    )


def test_restart_resumes_from_first_uncommitted_delivery(spark, silver):
    deliveries = {
        name: create_df(spark, "raw_encounters", [encounter(name)])
        for name in ("D1", "D2", "D3")
    }
    with stop_before_publishing("silver", version=3):
        changes.apply_deliveries(silver, deliveries)
    assert silver.read().count() == 5

    changes.apply_deliveries(silver, deliveries)
    assert (silver.table.version().number, silver.read().count()) == (4, 7)


def test_deliveries_with_same_name_and_size_are_deduplicated_by_content(spark, silver):
    for encounter_id in ("D1", "D2", "D2"):
        changes.apply_deliveries(
            silver,
            {"latest": create_df(spark, "raw_encounters", [encounter(encounter_id)])},
        )
    assert_same_rows(
        silver.read().filter("encounter_id LIKE 'd%'").select("encounter_id"),
        [("d1",), ("d2",)],
    )
    assert silver.table.version().number == 3


def test_merge_reads_only_affected_month_partitions(spark, silver):
    corrupt_partitions(silver.table, silver.table.version().folders)
    late_rows = [
        encounter("E3", admitted="01-04-2025"),
        encounter(None, admitted="30-04-2025"),
    ]
    silver.merge(layers.clean_rows(create_df(spark, "raw_encounters", late_rows)))
    assert silver.read_period(Period(date(2025, 4, 1), date(2025, 5, 1))).count() == 2


def test_correction_rewrites_only_affected_month_partition(spark, tmp_path):
    raw_df = create_df(
        spark,
        "raw_encounters",
        [encounter(f"E{n}", admitted=f"01-{n % 3 + 1}-2025") for n in range(9)],
    )
    silver = SilverTable(spark, str(tmp_path))
    silver.rebuild(layers.clean_rows(raw_df))
    partitions_before = set(silver.table.version().folders)
    feed_df = create_df(
        spark,
        "encounter_feed",
        [make_feed_message(1, 1, "amend", encounter("E1", admitted="09-02-2025"))],
    )
    changes.apply_corrections(silver, feed_df)

    changed_partitions = {
        path.partition("/")[2]
        for path in partitions_before ^ set(silver.table.version().folders)
    }
    assert changed_partitions == {
        "encounter_year=2025/id_made_up=false/encounter_month=2"
    }
    silver.register("corrected_silver")
    assert_same_rows(
        spark.table("corrected_silver"),
        layers.build_silver(changes.build_corrected_extract(raw_df, feed_df)),
    )


def test_corrections_update_and_delete_rows_but_never_match_surrogate_ids(
    spark, silver
):
    feed_df = create_df(
        spark,
        "encounter_feed",
        [
            make_feed_message(1, 1, "amend", encounter(" e1", admitted="01-03-2026")),
            make_feed_message(2, 1, "void", encounter("E2")),
            make_feed_message(3, 1, "void", encounter("P120250301")),
        ],
    )
    rows_before = silver.read().collect()
    with stop_before_publishing("silver", version=2):
        changes.apply_corrections(silver, feed_df)
    assert_same_rows(silver.read(), rows_before)

    changes.apply_corrections(silver, feed_df)
    assert_same_rows(
        silver.read().selectExpr("encounter_id", "year(encounter_date)"),
        [("e1", 2026), ("p120240301", 2024), ("p120250301", 2025)],
    )


def test_corrections_are_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    inputs = Inputs(spark, awkward_dir)
    silver = SilverTable(spark, str(tmp_path))
    silver.rebuild(inputs.cleaned())
    feed_df = inputs.table("encounter_feed")
    for predicate in ("received_at > '2025-10-01'", "received_at < '2026-02-15'"):
        changes.apply_corrections(silver, feed_df.filter(predicate))
    assert_matches_sql(
        silver.read(), awkward_dir, sql.load_statement("silver_corrections_upsert")
    )


def test_restating_one_date_preserves_other_snapshots(spark, tmp_path):
    january = date(2026, 1, 1)
    february = date(2026, 2, 1)
    feed_df = create_df(
        spark, "encounter_feed", [make_feed_message(1, 1, "void", encounter("E1"))]
    )

    def restate_totals(rows, as_of_dates):
        snapshots_df = changes.restate_kpis(
            create_df(spark, "raw_encounters", rows),
            feed_df,
            as_of_dates,
            str(tmp_path),
        )
        return snapshots_df.filter("kpi_name = 'kpi_1'").select("as_of", "kpi_value")

    assert_same_rows(
        restate_totals([encounter("E1")], [january, february]),
        [(january, "1"), (february, "0")],
    )
    assert_same_rows(
        restate_totals(map(encounter, ["E1", "E2", "E3"]), [february]),
        [(january, "1"), (february, "2")],
    )


def test_daily_restatement_reflects_each_feed_message(spark, tmp_path):
    days = [date(2026, 1, 14) + timedelta(offset) for offset in range(64)]
    operations_by_month = {1: "void", 2: "amend", 3: "void"}
    feed_df = create_df(
        spark,
        "encounter_feed",
        [
            make_feed_message(month, month, operation, encounter())
            for month, operation in operations_by_month.items()
        ],
    )
    snapshots_df = changes.restate_kpis(
        create_df(spark, "raw_encounters", [encounter()]), feed_df, days, str(tmp_path)
    )
    # A message received at midnight on the 15th first appears in the snapshot for the 16th.
    active_days = [
        day
        for day in days
        if day <= date(2026, 1, 15) or date(2026, 2, 15) < day <= date(2026, 3, 15)
    ]
    totals_df = snapshots_df.filter("kpi_name = 'kpi_1'").select("as_of", "kpi_value")
    assert_same_rows(
        totals_df, [(day, "1" if day in active_days else "0") for day in days]
    )


def test_upsert_proposals_is_idempotent(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    proposals_df = inputs.table("mapping_proposals")
    mappings_df = inputs.table("label_mappings")
    upserted_df = create_df(
        spark,
        "label_mappings",
        upsert_proposals(
            mappings_df, validate_proposals(proposals_df, mappings_df)
        ).collect(),
    )
    assert (
        upserted_df.count()
        == upserted_df.select("label_field", "raw_value").distinct().count()
        > mappings_df.count()
    )
    assert_same_rows(
        upsert_proposals(upserted_df, validate_proposals(proposals_df, upserted_df)),
        upserted_df,
    )
