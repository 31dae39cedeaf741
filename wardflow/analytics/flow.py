"""Patient flow metrics: arrival patterns, wait times, queue length and acuity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

from wardflow.config import STANDARD_RULES, Period
from wardflow.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_div,
    midnight_micros,
    utc_date,
    utc_hour,
)
from wardflow.functions.frames import cumulative_frame
from wardflow.operators.cleaning import stay_days
from wardflow.operators.quantiles import exact_percentiles
from wardflow.operators.tracking import join_visit_times
from wardflow.session import materialize

WAIT_COLUMNS = ("seconds_to_admission", "seconds_to_departure")


def profile_emergency_arrivals(gold: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute emergency arrivals and median time to departure for each of the 168 UTC hours of the week."""
    hour_of_week = weekday(utc_date("arrived_at")) * 24 + utc_hour("arrived_at")
    arrivals = join_visit_times(gold.filter("is_emergency = 1"), visits).filter(
        "arrived_at IS NOT NULL"
    )
    histogram = materialize(
        arrivals.groupBy(hour_of_week.alias("slot"), "seconds_to_departure").count()
    )

    arrival_counts = histogram.groupBy("slot").agg(F.sum("count").alias("arrivals"))
    medians = exact_percentiles(
        histogram,
        ["slot"],
        "seconds_to_departure",
        {"median_seconds_to_departure": 0.5},
    )
    hour_spine = gold.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id) AS slot"
    )
    return (
        hour_spine.join(arrival_counts, "slot", "left")
        .join(medians, "slot", "left")
        .fillna({"arrivals": 0})
        .selectExpr(
            "int(slot div 24 + 1) AS iso_weekday",
            "slot % 24 AS arrival_hour",
            "arrivals",
            "try_divide(arrivals, sum(arrivals) OVER ()) AS share",
            "median_seconds_to_departure",
        )
    )


def compute_flow_kpis(gold: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute tracking coverage and the exact median and p90 of each wait time, per department and encounter type."""
    keys = ["department", "encounter_type"]
    waits = join_visit_times(gold, visits).unpivot(
        [*keys, "is_tracked"], list(WAIT_COLUMNS), "wait", "seconds"
    )
    histogram = materialize(
        waits.groupBy(*keys, "wait", "seconds", "is_tracked").count()
    )

    coverage = (
        histogram.filter(col("wait") == WAIT_COLUMNS[0])
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("encounters"),
            expr("sum(if(is_tracked, count, 0)) AS tracked"),
        )
    )
    quantiles = {"median": 0.5, "p90": 0.9}
    pivot_exprs = [
        F.max(when(col("wait") == wait, col(name))).alias(f"{name}_{wait}")
        for wait in WAIT_COLUMNS
        for name in quantiles
    ]
    percentiles = (
        exact_percentiles(histogram, [*keys, "wait"], "seconds", quantiles)
        .groupBy(*keys)
        .agg(*pivot_exprs)
    )
    return coverage.join(percentiles, keys, "left")


def _roll_up_time_buckets(deltas: DataFrame, bucket_micros: int) -> DataFrame:
    """Roll up time buckets into coarser ones, each with a net ``change`` and a ``peak`` relative to its start."""
    bucketed = deltas.withColumn(
        "start", floor_div(col("at"), bucket_micros) * bucket_micros
    )
    prior_net_change = F.sum("change").over(
        cumulative_frame(Window.partitionBy("start").orderBy("at"))
    ) - col("change")
    return (
        bucketed.withColumn("peak", prior_net_change + col("peak"))
        .groupBy("start")
        .agg(
            F.max("peak").alias("peak"),
            *[
                F.sum(name).alias(name)
                for name in ("change", "arrivals", "on_the_hour")
            ],
        )
        .withColumnRenamed("start", "at")
    )


def compute_front_door_load(
    visits: DataFrame, census: DataFrame, period: Period = STANDARD_RULES.period
) -> DataFrame:
    """Compute arrivals, starting and peak queue length, and occupied beds for every UTC hour of ``period``.

    The queue length changes only when a wait begins or ends. These deltas are aggregated per timestamp,
    then per second, then per hour, so each rollup window sorts at most one second's timestamps or one
    hour's seconds.
    """
    start_micros = midnight_micros(period.start)
    end_micros = midnight_micros(period.end)
    lead_in_micros = start_micros - MICROS_PER_HOUR
    deltas = (
        visits.selectExpr(
            "unix_micros(arrived_at) AS begins",
            "unix_micros(coalesce(admitted_at, departed_at)) AS ends",
        )
        .filter(expr("begins < ends") & (col("ends") > start_micros))
        .selectExpr("stack(2, begins, 1, ends, -1) AS (at, change)")
        .filter(col("at") < end_micros)
        .groupBy(greatest("at", lit(lead_in_micros)).alias("at"))
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("arrivals"),
        )
        .selectExpr(
            "*",
            "change AS peak",
            f"if(at % {MICROS_PER_HOUR} = 0, change, 0) AS on_the_hour",
        )
    )
    hourly_deltas = _roll_up_time_buckets(
        _roll_up_time_buckets(deltas, MICROS_PER_SECOND), MICROS_PER_HOUR
    )

    hour_spine = visits.sparkSession.range(
        lead_in_micros, end_micros, MICROS_PER_HOUR, numPartitions=1
    ).toDF("at")
    prior_queue_length = F.sum("change").over(
        cumulative_frame(Window.orderBy("at"))
    ) - col("change")
    hourly_load = (
        hour_spine.join(hourly_deltas, "at", "left")
        .fillna(0)
        .select(
            timestamp_micros("at").alias("hour_start"),
            "arrivals",
            (prior_queue_length + col("on_the_hour")).alias("waiting_at_start"),
            (prior_queue_length + greatest("on_the_hour", "peak")).alias(
                "peak_waiting"
            ),
        )
        .filter(unix_micros("hour_start") >= start_micros)
    )
    daily_occupancy = census.groupBy("census_date").agg(
        F.sum("occupied_beds").alias("occupied_beds")
    )
    with_occupancy = hourly_load.join(
        daily_occupancy, utc_date("hour_start") == col("census_date"), "left"
    )
    return with_occupancy.drop("census_date").fillna({"occupied_beds": 0})


def aggregate_acuity_by_hour(gold: DataFrame, visits: DataFrame) -> DataFrame:
    """Aggregate high-acuity encounters and their mean length of stay per department and UTC hour of arrival.

    Untracked encounters are grouped under a null ``arrival_hour``.
    """
    return (
        join_visit_times(gold, visits)
        .groupBy("department", utc_hour("arrived_at").alias("arrival_hour"))
        .agg(
            count("*").alias("encounters"),
            F.sum("is_high_acuity").alias("high_acuity"),
            avg("is_high_acuity").alias("high_acuity_share"),
            avg(when(col("is_high_acuity") == 1, stay_days())).alias(
                "high_acuity_mean_los"
            ),
        )
    )
