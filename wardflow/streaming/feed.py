"""Streaming jobs for the live encounter feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit, struct

from wardflow.config import STANDARD_RULES, Rules
from wardflow.functions.columns import flag
from wardflow.functions.dates import month_start, utc_date
from wardflow.functions.tallies import total
from wardflow.operators.cleaning import is_valid_spell
from wardflow.operators.feed import (
    MESSAGE_SORT_COLUMNS,
    PAYLOAD_COLUMNS,
    SOURCE_ID,
    filter_messages_with_id,
    is_void,
)
from wardflow.plans.layers import validate_spells
from wardflow.streaming.job import StreamJob, append_to_parquet, upsert_into_table

LATE_AFTER_DAYS = 7


def land_bronze(feed: DataFrame, out_dir: str) -> StreamJob:
    """Append raw messages to bronze, deduplicated by ``message_id`` and partitioned by UTC month of receipt."""
    messages_df = feed.dropDuplicates(["message_id"]).withColumn(
        "received_month", month_start(utc_date("received_at"))
    )
    return append_to_parquet(messages_df, f"{out_dir}/feed_bronze", ["received_month"])


def track_latest_versions(feed: DataFrame, out_dir: str) -> StreamJob:
    """Maintain the latest version of each encounter, excluding voided ones.

    A void deletes the stored row but remains in the streaming state, so an older message cannot restore it.
    """
    message = struct(*MESSAGE_SORT_COLUMNS, "change_kind", *PAYLOAD_COLUMNS)
    latest_df = (
        filter_messages_with_id(feed)
        .groupBy(SOURCE_ID)
        .agg(F.max(message).alias("message"))
    )
    encounters_df = latest_df.selectExpr(f"{SOURCE_ID} AS encounter_id", "message.*")
    job = upsert_into_table(
        encounters_df,
        f"{out_dir}/latest_encounters",
        ["encounter_id"],
        delete=is_void(),
    )
    columns = ["encounter_id", "message_id", "received_at", *PAYLOAD_COLUMNS]
    return StreamJob(job.writers, lambda: job.read().select(*columns))


def monitor_feed(
    feed: DataFrame, out_dir: str, rules: Rules = STANDARD_RULES
) -> StreamJob:
    """Count deliveries, distinct messages and data quality issues per UTC date of receipt and change kind."""
    keys = ["received_date", "change_kind"]
    received_df = feed.withColumn("received_date", utc_date("received_at"))
    metric_exprs = {
        "messages": lit(1),
        "missing_ids": flag("encounter_id IS NULL"),
        "invalid_spells": flag(~is_valid_spell()),
        "late_messages": flag(
            datediff("received_date", "discharge_date") > LATE_AFTER_DAYS
        ),
    }
    deduplicated_df = (
        validate_spells(received_df, rules)
        .withColumns(metric_exprs)
        .select("message_id", *keys, *metric_exprs)
        .dropDuplicates(["message_id"])
    )
    # Streaming does not support distinct counts, so union all deliveries with the deduplicated messages and sum.
    metrics_df = (
        received_df.select(*keys, lit(1).alias("deliveries"))
        .unionByName(deduplicated_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*[total(name).alias(name) for name in ("deliveries", *metric_exprs)])
    )
    return upsert_into_table(metrics_df, f"{out_dir}/feed_monitor", keys)
