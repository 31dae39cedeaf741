"""Merge late-arriving rows and corrections from the change feed into silver, and report the resulting changes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    posexplode,
    sequence,
    timestamp_micros,
    when,
)

from wardflow.config import STANDARD_DICTIONARIES, STANDARD_RULES, Rules
from wardflow.functions.dates import midnight_micros
from wardflow.functions.text import standardized
from wardflow.operators import feed as messages
from wardflow.operators.cleaning import filter_period
from wardflow.operators.digests import compute_checksum
from wardflow.operators.feed import SOURCE_ID
from wardflow.operators.joins import lookup_join, prefilter_by_keys
from wardflow.operators.kpis import kpi_results
from wardflow.operators.labels import LabelMappings
from wardflow.plans import layers
from wardflow.plans.stored import SilverTable
from wardflow.schemas import RAW_COLUMNS, SILVER_COLUMNS, require_columns
from wardflow.session import materialize
from wardflow.sources.store import Table

# The as-of dates on which a row is valid must fit in a 64-bit bitmask.
_DATES_PER_PASS = 62


def split_feed_into_deliveries(
    feed: DataFrame, cutoff_dates: Sequence[date]
) -> dict[str, DataFrame]:
    """Split the feed's additions into named deliveries at 00:00 UTC on each cutoff date, oldest first."""
    bounds = [None, *sorted(set(cutoff_dates)), None]
    deliveries = {}
    for start, end in zip(bounds, bounds[1:]):
        delivery_df = feed.filter(messages.is_addition())
        if start:
            delivery_df = delivery_df.filter(~_received_before(start))
        if end:
            delivery_df = delivery_df.filter(_received_before(end))
        deliveries[f"{start or ''}..{end or ''}"] = delivery_df
    return deliveries


def _received_before(cutoff_date: date) -> Column:
    return col("received_at") < timestamp_micros(lit(midnight_micros(cutoff_date)))


def apply_deliveries(
    silver: SilverTable,
    deliveries: Mapping[str, DataFrame],
    dictionaries: LabelMappings = STANDARD_DICTIONARIES,
    rules: Rules = STANDARD_RULES,
) -> None:
    """Merge deliveries of raw rows into ``silver`` in order, skipping those already applied.

    A delivery's name and checksum are committed atomically with its rows. A restart therefore resumes
    at the first uncommitted delivery, and a delivery whose rows have changed is merged again.
    """
    for name, delivery_df in deliveries.items():
        metadata_key = f"delivery {name}"
        checksum = compute_checksum(require_columns(delivery_df, RAW_COLUMNS))
        if silver.table.version().marks.get(metadata_key) != checksum:
            silver.merge(
                layers.clean_rows(delivery_df, dictionaries, rules),
                marks={metadata_key: checksum},
            )


def apply_corrections(
    silver: SilverTable,
    feed: DataFrame,
    dictionaries: LabelMappings = STANDARD_DICTIONARIES,
    rules: Rules = STANDARD_RULES,
) -> None:
    """Upsert or delete each encounter's rows in ``silver`` according to its latest message.

    The latest messages are logged alongside the table, so an out-of-order batch cannot overwrite a
    newer correction. After a failure, rerunning with the same messages completes the merge.
    """
    batch_latest = materialize(
        messages.get_latest_messages(messages.filter_messages_with_id(feed))
    )
    message_log = Table(feed.sparkSession, f"{silver.table.path}/decisions")
    latest_messages = batch_latest
    if message_log.exists():
        logged_messages = prefilter_by_keys(
            message_log.read(), batch_latest, [SOURCE_ID], batch_latest.count()
        )
        latest_messages = materialize(
            messages.get_latest_messages(batch_latest.unionByName(logged_messages))
        )
    message_log.append(batch_latest)

    delete_keys = latest_messages.select(col(SOURCE_ID).alias("encounter_id"))
    silver.merge(
        layers.clean_rows(
            _select_upsert_messages(latest_messages, feed), dictionaries, rules
        ),
        delete_keys,
    )


def _select_upsert_messages(latest_messages: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the messages to upsert as raw rows: the latest per ID plus those without an ID, excluding voids."""
    return (
        latest_messages.drop(SOURCE_ID)
        .unionByName(messages.filter_messages_without_id(feed))
        .filter(~messages.is_void())
    )


def _union_as_text(
    extract: DataFrame, new_rows: DataFrame, *extra_columns: str
) -> DataFrame:
    columns = [*[f"string({name}) AS {name}" for name in RAW_COLUMNS], *extra_columns]
    return extract.selectExpr(*columns).unionByName(new_rows.selectExpr(*columns))


def append_feed_additions(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Union the extract with the encounters added by the feed, casting the raw columns to strings."""
    return _union_as_text(raw, feed.filter(messages.is_addition()))


def _join_by_source_id(raw: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join on the source ID. Rows with a null key bypass the join, since they cannot match and would cause skew."""
    keyed_df = raw.withColumn(SOURCE_ID, standardized("encounter_id"))
    joined_df = lookup_join(
        keyed_df.filter(isnotnull(SOURCE_ID)), lookup_df, [SOURCE_ID], how
    )
    return joined_df.unionByName(
        keyed_df.filter(isnull(SOURCE_ID)), allowMissingColumns=True
    )


def build_corrected_extract(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the extract as strings, with each encounter's rows upserted or deleted by its latest message."""
    latest_messages = messages.get_latest_messages(
        messages.filter_messages_with_id(feed)
    )
    unchanged_df = _join_by_source_id(
        raw, latest_messages.select(SOURCE_ID), "left_anti"
    )
    return _union_as_text(unchanged_df, _select_upsert_messages(latest_messages, feed))


def diff_versions(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str] = SILVER_COLUMNS
) -> DataFrame:
    """Return the multiset diff of two versions, with one row per ``added`` or ``removed`` occurrence."""
    signed_df = old_df.selectExpr(*columns, "-1 AS change").unionByName(
        new_df.selectExpr(*columns, "1 AS change")
    )
    return (
        signed_df.groupBy(*columns)
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
        .withColumn("copy", explode(sequence(lit(1), F.abs("change"))))
        .selectExpr("if(change > 0, 'added', 'removed') AS diff_kind", *columns)
    )


def restate_kpis(
    raw: DataFrame,
    feed: DataFrame,
    as_of: Sequence[date],
    target_path: str,
    dictionaries: LabelMappings = STANDARD_DICTIONARIES,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Write a point-in-time KPI snapshot for 00:00 UTC on each ``as_of`` date and return all stored snapshots.

    Snapshots of other dates are preserved. The extract is cleaned and deduplicated once per batch of
    dates, with each row carrying a bitmask of the dates on which it is valid.
    """
    table = Table(raw.sparkSession, target_path, partition_by=["as_of"])
    dates = sorted(set(as_of))
    for offset in range(0, len(dates), _DATES_PER_PASS):
        batch_dates = dates[offset : offset + _DATES_PER_PASS]
        cleaned = layers.clean_rows(
            _build_rows_with_validity_mask(raw, feed, batch_dates),
            dictionaries,
            rules,
            carry=["counts_on"],
        )
        snapshots = (
            filter_period(cleaned, period=rules.period)
            .groupBy(*SILVER_COLUMNS)
            .agg(bit_or("counts_on").alias("counts_on"))
            .select("*", posexplode(lit(batch_dates)).alias("bit", "as_of"))
            .filter("bit_get(counts_on, bit) = 1")
        )
        date_spine = raw.sparkSession.range(1).select(
            explode(lit(batch_dates)).alias("as_of")
        )
        kpis = kpi_results(
            layers.add_gold_flags(snapshots, rules),
            rules,
            by=["as_of"],
            groups=date_spine,
        )
        table.append(
            kpis.repartition("as_of"), replacing=[{"as_of": day} for day in batch_dates]
        )
    return table.read()


def _build_rows_with_validity_mask(
    raw: DataFrame, feed: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Union extract rows and messages as strings, setting bit ``i`` of ``counts_on`` if valid on ``dates[i]``."""
    all_dates_mask = (1 << len(dates)) - 1
    received_mask = sum(
        when(_received_before(day), 1 << bit).otherwise(0).cast("long")
        for bit, day in enumerate(dates)
    )
    received_messages = feed.filter(_received_before(dates[-1])).withColumn(
        "counts_on", received_mask
    )

    # Per encounter, the latest message between two as-of dates is valid until a later interval's message supersedes it.
    latest_messages = messages.get_latest_messages(
        messages.filter_messages_with_id(received_messages), "counts_on"
    )
    superseded_mask = lag("counts_on", 1, 0).over(
        Window.partitionBy(SOURCE_ID).orderBy("counts_on")
    )
    latest_messages = materialize(
        latest_messages.withColumn("counts_on", col("counts_on") - superseded_mask)
    )

    correction_masks = latest_messages.groupBy(SOURCE_ID).agg(
        bit_or("counts_on").alias("corrected_on")
    )
    extract = _join_by_source_id(raw, correction_masks, "left")
    extract = extract.withColumn(
        "counts_on", all_dates_mask - coalesce("corrected_on", lit(0))
    )
    return _union_as_text(
        extract,
        _select_upsert_messages(latest_messages, received_messages),
        "counts_on",
    )
