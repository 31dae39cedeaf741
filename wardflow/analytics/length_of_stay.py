"""Length-of-stay (LOS) analytics: case-mix benchmarks, distributions, long stays and trim points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from wardflow.functions.frames import cumulative_frame, full_partition_frame
from wardflow.functions.tallies import weighted_mean, weighted_percentile, weighted_sum
from wardflow.operators.cleaning import is_stay
from wardflow.operators.joins import lookup_join
from wardflow.operators.tracking import join_visit_times
from wardflow.session import materialize

PATHWAY_KEY = ("department", "primary_diagnosis")


def count_stays_by_length(encounters: DataFrame, *keys: str) -> DataFrame:
    """Return the ``count`` of stays grouped by ``keys`` and length of stay in ``days``."""
    return (
        encounters.filter(is_stay())
        .groupBy(*keys, col("length_of_stay_days").alias("days"))
        .count()
    )


def aggregate_bed_days_by_casemix(gold: DataFrame) -> DataFrame:
    """Aggregate stay counts and bed days per department, diagnosis and severity."""
    return (
        gold.filter(is_stay())
        .groupBy(*PATHWAY_KEY, "severity_level")
        .agg(
            F.count("*").alias("stays"),
            F.sum("length_of_stay_days").alias("observed_bed_days"),
        )
    )


def compute_casemix_benchmark(gold: DataFrame) -> DataFrame:
    """Compare observed and expected bed days per pathway, using the hospital's mean LOS by diagnosis and severity."""
    casemix_window = Window.partitionBy("primary_diagnosis", "severity_level")
    expected_los = F.sum("observed_bed_days").over(casemix_window) / F.sum(
        "stays"
    ).over(casemix_window)
    return (
        aggregate_bed_days_by_casemix(gold)
        .withColumn("expected_bed_days", col("stays") * expected_los)
        .groupBy(*PATHWAY_KEY)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("stays", "observed_bed_days", "expected_bed_days")
            ]
        )
        .withColumn("los_index", try_divide("observed_bed_days", "expected_bed_days"))
    )


def profile_length_of_stay(gold: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute exact LOS distribution statistics per department, diagnosis and discharge destination."""
    keys = (*PATHWAY_KEY, "discharge_destination")
    return (
        count_stays_by_length(join_visit_times(gold, visits), *keys)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("stays"),
            weighted_sum("days").alias("bed_days"),
            weighted_mean("days").alias("mean_los"),
            weighted_percentile("days", 0.5).alias("median_los"),
            weighted_percentile("days", 0.9).alias("p90_los"),
            weighted_percentile("days", 0.99).alias("p99_los"),
            F.max("days").alias("max_los"),
        )
    )


def find_long_stays(gold: DataFrame, percentile: int = 95) -> DataFrame:
    """Return the stays longer than their department's nearest-rank LOS ``percentile``."""
    output_columns = (
        "encounter_id",
        "patient_id",
        "admission_date",
        "discharge_date",
        "department",
        "length_of_stay_days",
    )
    stays = materialize(gold.filter(is_stay()).select(*output_columns, "is_admitted"))
    los_window = Window.partitionBy("department").orderBy("days")
    reaches_percentile = 100 * F.sum("count").over(
        cumulative_frame(los_window)
    ) >= percentile * F.sum("count").over(full_partition_frame(los_window))
    thresholds = (
        count_stays_by_length(stays, "department")
        .withColumn("covering_days", when(reaches_percentile, col("days")))
        .groupBy("department")
        .agg(
            F.min("covering_days").alias("threshold_days"),
            weighted_sum("days").alias("department_days"),
        )
    )
    return (
        lookup_join(stays, thresholds, ["department"])
        .filter("length_of_stay_days > threshold_days")
        .selectExpr(
            *output_columns,
            "threshold_days",
            "length_of_stay_days - threshold_days AS excess_days",
            "length_of_stay_days / department_days AS bed_day_share",
        )
    )


def _is_outlier(days: Column, stats: Column, num_stddevs: int) -> Column:
    """Check if ``days`` is more than ``num_stddevs`` standard deviations above the mean, using integer arithmetic."""
    scaled_deviation = stats["n"] * days - stats["sum"]
    scaled_variance = stats["n"] * stats["squares"] - stats["sum"] * stats["sum"]
    return (scaled_deviation > 0) & (
        scaled_deviation * scaled_deviation > num_stddevs**2 * scaled_variance
    )


def compute_trim_points(gold: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Compute each pathway's trim point and trimmed mean LOS by removing high outliers until none remain.

    The retained stays are always a prefix in LOS order, so cumulative sums give the mean and standard
    deviation of every possible retained set. A single fold over a pathway's distinct lengths, in
    descending order, then runs all trimming rounds without another pass over the data.
    """
    cumulative_window = cumulative_frame(
        Window.partitionBy(*PATHWAY_KEY).orderBy("days")
    )
    count = col("count").cast("decimal(20,0)")
    days = col("days")
    moments = {"n": count, "sum": count * days, "squares": count * days * days}
    cumulative_stats = struct(
        days,
        *[
            F.sum(value).over(cumulative_window).alias(name)
            for name, value in moments.items()
        ],
    )
    pathways = (
        count_stays_by_length(gold, *PATHWAY_KEY)
        .withColumn("remainder", cumulative_stats)
        .groupBy(*PATHWAY_KEY)
        .agg(sort_array(collect_list("remainder"), asc=False).alias("remainders"))
        .withColumn("whole", col("remainders")[0])
    )

    def build_state(baseline_stats: Column, rounds: Column, converged: bool) -> Column:
        return struct(
            baseline_stats.alias("basis"),
            rounds.alias("trims"),
            lit(converged).alias("settled"),
        )

    def update_state(acc: Column, stats: Column) -> Column:
        # ``basis`` holds the statistics from the start of the current round. Once that round finds no more
        # outliers, the next one starts from ``stats`` or, if it would remove nothing, ``stats`` is final.
        still_trimming = (acc["trims"] > 0) & _is_outlier(
            stats["days"], acc["basis"], num_stddevs
        )
        return (
            when(acc["settled"] | still_trimming, acc)
            .when(
                _is_outlier(stats["days"], stats, num_stddevs),
                build_state(stats, acc["trims"] + 1, False),
            )
            .otherwise(build_state(stats, acc["trims"], True))
        )

    with_final_state = pathways.withColumn(
        "end",
        aggregate("remainders", build_state(col("whole"), lit(0), False), update_state),
    )
    return with_final_state.withColumn("kept", col("end.basis")).selectExpr(
        *PATHWAY_KEY,
        "bigint(whole.n) AS stays",
        "bigint(kept.n) AS kept_stays",
        "end.trims AS rounds",
        "kept.days AS trim_point_days",
        "double(kept.sum) / double(kept.n) AS trimmed_mean_los",
        "bigint(whole.sum - kept.sum - (whole.n - kept.n) * kept.days) AS excess_bed_days",
    )
