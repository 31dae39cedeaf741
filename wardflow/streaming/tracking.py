"""Streaming jobs for live tracking events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, explode, unix_micros, window

from wardflow.functions.dates import MICROS_PER_DAY, floor_div
from wardflow.operators.joins import lookup_join, prefilter_by_keys
from wardflow.operators.tracking import (
    EVENT_KINDS,
    match_arrival_outcomes,
    filter_valid_events,
)
from wardflow.session import materialize
from wardflow.sources.store import KeyedTable, Table, append_batch_if_absent
from wardflow.streaming.job import StreamJob, for_each_batch, upsert_into_table


def _deduplicate_events(events: DataFrame) -> DataFrame:
    return (
        filter_valid_events(events)
        .drop("discharge_destination")
        .dropDuplicates(["event_id"])
    )


def _to_epoch_day(timestamp_col: str) -> Column:
    return floor_div(unix_micros(timestamp_col), MICROS_PER_DAY)


def track_arrival_outcomes(events: DataFrame, out_dir: str) -> StreamJob:
    """Match each arrival to the event that ended its wait, handling out-of-order events.

    A stream-stream join cannot update a match when an earlier outcome arrives late. Instead, events are appended
    to a log partitioned by week, and each micro-batch recomputes the matches for the encounters and days it affects.
    """
    path = f"{out_dir}/arrival_outcomes"
    join_keys = ["encounter_id", "day"]
    event_log = Table(events.sparkSession, f"{path}.events", partition_by=["week"])
    outcomes_table = KeyedTable(events.sparkSession, path, ["event_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = append_batch_if_absent(
            event_log, batch_df.withColumn("week", floor_div(col("day"), 7)), batch_id
        )
        # Safe to collect: at most one row per calendar day.
        counts_by_day = dict(new_events_df.groupBy("day").count().collect())

        def explode_day_offsets(*offsets: int) -> DataFrame:
            days = array(*[col("day") + offset for offset in offsets])
            return new_events_df.select("encounter_id", explode(days).alias("day"))

        # Read one day on either side: an event can end a wait that began that day or the day before,
        # and a wait that begins that day may end the day after.
        candidates_df = event_log.read(
            partitions=[
                {"week": (day + offset) // 7}
                for day in counts_by_day
                for offset in (-1, 1)
            ]
        )
        matched_df = match_arrival_outcomes(
            materialize(
                prefilter_by_keys(
                    candidates_df,
                    explode_day_offsets(-1, 0, 1),
                    join_keys,
                    3 * sum(counts_by_day.values()),
                )
            )
        )
        affected_keys_df = explode_day_offsets(-1, 0).distinct()
        outcomes_table.upsert(
            lookup_join(
                matched_df.withColumn("day", _to_epoch_day("arrived_at")),
                affected_keys_df,
                join_keys,
                "left_semi",
            ).drop("day")
        )

    return for_each_batch(
        _deduplicate_events(events).withColumn("day", _to_epoch_day("event_at")),
        path,
        process_batch,
        outcomes_table.read,
    )


def track_front_door(
    events: DataFrame, out_dir: str, span: str = "3 hours", step: str = "1 hour"
) -> StreamJob:
    """Count arrivals, admissions and departures over sliding event-time windows."""
    counts_df = (
        _deduplicate_events(events)
        .groupBy(window("event_at", span, step))
        .agg(
            *[
                count_if(col("event_kind") == kind).alias(f"{kind}s")
                for kind in EVENT_KINDS
            ]
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
    )
    return upsert_into_table(
        counts_df, f"{out_dir}/front_door_windows", ["window_start"]
    )
