"""Streaming jobs for raw encounters: cleaning, daily metrics, readmission alerts and the KPI table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wardflow.analytics.beds import filter_patient_stays
from wardflow.analytics.returns import find_changed_alerts
from wardflow.config import STANDARD_DICTIONARIES, STANDARD_RULES, Rules
from wardflow.functions.tallies import total
from wardflow.operators.cleaning import filter_period, stay_days
from wardflow.operators.labels import LabelMappings
from wardflow.operators.readmissions import SPAN_KEY
from wardflow.plans import layers
from wardflow.plans.continuous import IncrementalWarehouse
from wardflow.plans.histories import StayHistoryStore
from wardflow.schemas import SILVER_COLUMNS
from wardflow.sources.store import KeyedTable
from wardflow.streaming.job import (
    StreamJob,
    append_to_parquet,
    for_each_batch,
    upsert_into_table,
)


def _clean_and_filter_period(
    raw: DataFrame, dictionaries: LabelMappings, rules: Rules
) -> DataFrame:
    return filter_period(
        layers.clean_rows(raw, dictionaries, rules), period=rules.period
    )


def clean_and_deduplicate(
    raw: DataFrame,
    out_dir: str,
    dictionaries: LabelMappings = STANDARD_DICTIONARIES,
    rules: Rules = STANDARD_RULES,
) -> StreamJob:
    """Publish cleaned, deduplicated encounters and quarantine invalid spells.

    Identifiers are not repaired: a later row could renumber them, and the output is append-only.
    """
    encounters_df = layers.deduplicate_encounters(
        layers.clean_rows(raw, dictionaries, rules)
    )
    cleaned_job = append_to_parquet(encounters_df, f"{out_dir}/cleaned_encounters")
    quarantine_job = append_to_parquet(
        layers.get_rejected_rows(raw, rules),
        f"{out_dir}/quarantined_spells",
        ["reason"],
    )
    return StreamJob([*cleaned_job.writers, *quarantine_job.writers], cleaned_job.read)


def track_daily_activity(
    raw: DataFrame,
    out_dir: str,
    dictionaries: LabelMappings = STANDARD_DICTIONARIES,
    rules: Rules = STANDARD_RULES,
) -> StreamJob:
    """Maintain daily metrics per department for the reporting period, including late-arriving rows."""
    keys = ["encounter_date", "department"]
    gold_df = layers.add_gold_flags(
        layers.deduplicate_encounters(
            _clean_and_filter_period(raw, dictionaries, rules)
        ),
        rules,
    )
    metrics_df = gold_df.groupBy(*keys).agg(
        count("*").alias("encounters"),
        F.sum("is_admitted").alias("admitted"),
        F.sum("is_high_acuity").alias("high_acuity"),
        F.sum("is_emergency").alias("emergencies"),
        total(stay_days()).alias("bed_days"),
    )
    return upsert_into_table(metrics_df, f"{out_dir}/daily_activity", keys)


def track_readmissions(
    raw: DataFrame,
    out_dir: str,
    dictionaries: LabelMappings = STANDARD_DICTIONARIES,
    rules: Rules = STANDARD_RULES,
) -> StreamJob:
    """Maintain readmission alerts for stays that may arrive out of order.

    Each micro-batch recomputes the stay histories of its patients, then inserts, updates or deletes the affected alerts.
    """
    path = f"{out_dir}/readmission_alerts"
    history_store = StayHistoryStore(raw.sparkSession, f"{path}.histories")
    alerts_table = KeyedTable(raw.sparkSession, path, ["patient_id", "admission_date"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spans_df = batch_df.groupBy(*SPAN_KEY).agg(count("*").alias("stays"))
        alerts_table.upsert(
            find_changed_alerts(history_store.add(spans_df, batch_id), rules),
            delete=col("readmissions") == 0,
        )

    stays_df = layers.deduplicate_encounters(
        filter_patient_stays(_clean_and_filter_period(raw, dictionaries, rules))
    )
    return for_each_batch(
        stays_df.select(*SPAN_KEY), path, process_batch, alerts_table.read
    )


def track_kpis(
    raw: DataFrame,
    out_dir: str,
    dictionaries: LabelMappings = STANDARD_DICTIONARIES,
    rules: Rules = STANDARD_RULES,
) -> StreamJob:
    """Update the silver, gold and KPI tables after every micro-batch."""
    warehouse = IncrementalWarehouse(raw.sparkSession, out_dir, rules)
    cleaned_df = layers.clean_rows(raw, dictionaries, rules).select(
        *SILVER_COLUMNS, layers.SOURCE_ORDER
    )
    return for_each_batch(
        cleaned_df, warehouse.kpis.path, warehouse.absorb, warehouse.kpis.read
    )
