"""Patient-tracking events: arrivals, admissions and departures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    nullif,
    struct,
    unix_micros,
    when,
)

from wardflow.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_div,
)
from wardflow.functions.frames import preceding_rows_frame, cumulative_frame
from wardflow.operators.cleaning import standardize_text
from wardflow.operators.joins import lookup_join

EVENT_KINDS = ("arrival", "admission", "departure")


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Standardize text and keep events with an encounter ID, a timestamp and a known kind. Supports streaming."""
    standardized_df = standardize_text(
        events, ("encounter_id", "event_kind", "discharge_destination"), ()
    )
    return standardized_df.filter(
        isnotnull("encounter_id")
        & isnotnull("event_at")
        & col("event_kind").isin(*EVENT_KINDS)
    )


def _when_event_kind(kind: str, value: Column) -> Column:
    return when(col("event_kind") == kind, value)


def _seconds_from_arrival(end_col: str) -> Column:
    elapsed_micros = unix_micros(end_col) - unix_micros("arrived_at")
    return when(elapsed_micros >= 0, floor_div(elapsed_micros, MICROS_PER_SECOND))


def compute_visit_times(events: DataFrame) -> DataFrame:
    """Return each tracked encounter's first arrival, first admission, last departure and durations from arrival."""
    event_at = col("event_at")
    return (
        filter_valid_events(events)
        .groupBy("encounter_id")
        .agg(
            F.min(_when_event_kind("arrival", event_at)).alias("arrived_at"),
            F.min(_when_event_kind("admission", event_at)).alias("admitted_at"),
            F.max(
                _when_event_kind(
                    "departure", struct(event_at, "event_id", "discharge_destination")
                )
            ).alias("exit"),
        )
        .selectExpr(
            "* EXCEPT (exit)",
            "exit.event_at AS departed_at",
            "exit.discharge_destination",
        )
        .withColumns(
            {
                "seconds_to_admission": _seconds_from_arrival("admitted_at"),
                "seconds_to_departure": _seconds_from_arrival("departed_at"),
            }
        )
    )


def join_visit_times(encounters: DataFrame, visit_times: DataFrame) -> DataFrame:
    """Left join the :func:`compute_visit_times` columns and ``is_tracked`` onto encounters; null if untracked."""
    return lookup_join(
        encounters, visit_times.withColumn("is_tracked", lit(True)), ["encounter_id"]
    )


def match_arrival_outcomes(events: DataFrame) -> DataFrame:
    """Match each arrival to the first admission or departure of its encounter within 24 hours.

    ``events`` must be valid and deduplicated. To avoid joining each arrival to every candidate outcome,
    events are aggregated per timestamp and bucketed by hour. The next outcome is looked up in the same
    bucket, falling back to the earliest outcome of any later bucket. Each window partition therefore
    holds either one hour of an encounter or one row per hour.
    """
    # Admissions win timestamp ties because "admission" sorts before "departure".
    event_times = (
        events.groupBy("encounter_id", "event_at")
        .agg(F.min(nullif("event_kind", lit("arrival"))).alias("kind"))
        .withColumns(
            {
                "end": when(isnotnull("kind"), struct("event_at", "kind")),
                "hour": floor_div(unix_micros("event_at"), MICROS_PER_HOUR),
            }
        )
    )
    later_hours_window = preceding_rows_frame(
        Window.partitionBy("encounter_id").orderBy(desc("hour"))
    )
    later_hour_outcomes = (
        event_times.groupBy("encounter_id", "hour")
        .agg(F.min("end").alias("first_end"))
        .select(
            "encounter_id",
            "hour",
            F.min("first_end").over(later_hours_window).alias("later_end"),
        )
    )
    rest_of_hour_window = cumulative_frame(
        Window.partitionBy("encounter_id", "hour").orderBy(desc("event_at"))
    )
    next_outcomes = (
        event_times.join(later_hour_outcomes, ["encounter_id", "hour"])
        .select(
            "encounter_id",
            "event_at",
            coalesce(F.min("end").over(rest_of_hour_window), "later_end").alias(
                "next_end"
            ),
        )
        .filter(
            unix_micros("next_end.event_at") - unix_micros("event_at") <= MICROS_PER_DAY
        )
    )
    return lookup_join(
        events.filter("event_kind = 'arrival'"),
        next_outcomes,
        ["encounter_id", "event_at"],
    ).selectExpr(
        "event_id",
        "encounter_id",
        "event_at AS arrived_at",
        "coalesce(next_end.kind, 'unresolved') AS outcome",
        "next_end.event_at AS outcome_at",
    )
