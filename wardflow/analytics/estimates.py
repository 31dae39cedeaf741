"""Approximate aggregations with known error bounds for very large tables, and audit sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from wardflow.analytics.flow import WAIT_COLUMNS
from wardflow.functions.columns import constant_array, row_hash
from wardflow.functions.dates import month_start, utc_date
from wardflow.functions.text import standardized
from wardflow.schemas import SILVER_COLUMNS

# 2^15 HyperLogLog registers: a standard error of 0.6%, in at most 32 kB.
HLL_LG_CONFIG_K = 15

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

# Audit sampling weights: an encounter is sampled with probability 1 / weight.
HIGH_ACUITY_WEIGHT = 10
ORDINARY_WEIGHT = 50


def _hll_sketch(col_name: str) -> Column:
    # Hash first: the sketch ignores empty strings, which count as values here.
    return hll_sketch_agg(
        when(isnotnull(col_name), xxhash64(col_name)), HLL_LG_CONFIG_K
    )


def estimate_cardinalities(raw: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct counts of IDs and rows, without shuffling the input rows."""
    return raw.agg(
        count("*").alias("total_rows"),
        hll_sketch_estimate(_hll_sketch("encounter_id")).alias("approx_encounter_ids"),
        hll_sketch_estimate(_hll_sketch("patient_id")).alias("approx_patient_ids"),
        hll_sketch_estimate(
            hll_sketch_agg(row_hash(raw.columns), HLL_LG_CONFIG_K)
        ).alias("approx_distinct_rows"),
    )


def build_patient_sketches(gold: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of patient IDs per department and month."""
    return (
        gold.filter("patient_id IS NOT NULL")
        .groupBy("department", month_start("encounter_date").alias("month_start"))
        .agg(
            count("*").alias("encounters"), _hll_sketch("patient_id").alias("patients")
        )
    )


def roll_up_patient_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients over a department and month cube by merging :func:`build_patient_sketches` output."""
    return sketches.cube("department", "month_start").agg(
        F.sum("encounters").alias("encounters"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
    )


def estimate_wait_percentiles(
    visits: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of time to admission and time to departure per UTC month of arrival."""
    estimates = percentile_approx(
        "seconds", [percent / 100 for percent in percentiles], PERCENTILE_ACCURACY
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        visits.withColumn("month_start", month_start(utc_date("arrived_at")))
        .unpivot(["month_start"], list(WAIT_COLUMNS), "measure", "seconds")
        .filter("seconds IS NOT NULL")
        .groupBy("measure", "month_start")
        .agg(count("*").alias("visits"), estimates.alias("estimates"))
        .select("*", explode(percentile_map).alias("percentile", "approx_seconds"))
        .select("measure", "month_start", "percentile", "visits", "approx_seconds")
    )


def find_frequent_patient_ids(raw: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the patient IDs that appear in more than ``min_share`` of the rows with a non-null ID.

    ``freqItems`` finds candidates in bounded memory and a second scan counts only those candidates,
    which avoids shuffling the full set of IDs.
    """
    patient_ids = raw.select(standardized("patient_id").alias("patient_id")).filter(
        "patient_id IS NOT NULL"
    )
    (candidates,) = patient_ids.freqItems(["patient_id"], support=min_share / 2).first()
    # Small enough to broadcast: at most 2 / min_share rows.
    candidates_df = raw.sparkSession.range(1).select(
        explode(constant_array(candidates)).alias("candidate")
    )
    return (
        patient_ids.join(
            broadcast(candidates_df), col("patient_id") == col("candidate"), "left"
        )
        .groupBy(col("candidate").alias("patient_id"))
        .agg(count("*").alias("approx_rows"))
        .withColumn("total_rows", F.sum("approx_rows").over(Window.partitionBy()))
        .filter(
            isnotnull("patient_id")
            & (col("approx_rows") > min_share * col("total_rows"))
        )
    )


def draw_audit_sample(gold: DataFrame, seed: int) -> DataFrame:
    """Draw a weighted sample, stratified by acuity.

    Rows are selected by a seeded hash of their values, so the result is independent of partitioning and retries.
    """
    weight = when(col("is_high_acuity") == 1, HIGH_ACUITY_WEIGHT).otherwise(
        ORDINARY_WEIGHT
    )
    sample_hash = xxhash64(row_hash(SILVER_COLUMNS), lit(seed).cast("long"))
    return gold.filter(pmod(sample_hash, weight) == 0).select(
        *SILVER_COLUMNS, weight.alias("sample_weight")
    )
