"""Test approximate aggregations and sampling against exact SQL results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_same_rows, run_sql
from wardflow.analytics.estimates import draw_audit_sample
from wardflow.jobs import audits, profiling, reports, sql
from wardflow.jobs.inputs import Inputs


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, query):
    return run_sql(data_dir, sql.expand_includes(query))[1]


def is_close(estimate, truth):
    return abs(estimate - truth) <= max(2, 0.05 * truth)


def test_approx_cardinalities_are_within_tolerance(spark, data_dir):
    (exact,) = run_exact_query(
        data_dir,
        "SELECT *, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_encounters)) FROM $profile_cardinality",
    )
    (estimate,) = profiling.approx_cardinality_profile(spark, data_dir).collect()
    assert estimate.total_rows == exact[0]
    assert all(map(is_close, estimate, exact))


def test_approx_patient_rollup_counts_distinct_patients(spark, data_dir):
    query = """
        SELECT department, date_trunc('month', encounter_date)::DATE AS month, count(*), count(DISTINCT patient_id)
        FROM $gold_build WHERE patient_id IS NOT NULL GROUP BY CUBE (department, month) HAVING count(*) > 0"""
    exact = {row[:2]: row[2:] for row in run_exact_query(data_dir, query)}
    estimates = reports.approx_patient_rollup(spark, data_dir).collect()
    assert {row[:2]: row.encounters for row in estimates} == {
        key: counts[0] for key, counts in exact.items()
    }
    assert all(is_close(row.approx_patients, exact[row[:2]][1]) for row in estimates)


def test_approx_wait_percentiles_are_within_rank_tolerance(spark, data_dir):
    query = """
        SELECT measure, date_trunc('month', timezone('UTC', arrived_at))::DATE, list(seconds ORDER BY seconds)
        FROM $visit_flow_times UNPIVOT (seconds FOR measure IN (seconds_to_admission, seconds_to_departure))
        GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in run_exact_query(data_dir, query)}
    estimates = reports.approx_flow_percentiles(spark, data_dir).collect()
    assert {row[:3] for row in estimates} == {
        (*key, percentile) for key in exact for percentile in (50, 90, 95, 99)
    }
    for row in estimates:
        values = exact[row[:2]]
        ranks = range(
            bisect_left(values, row.approx_seconds) + 1,
            bisect_right(values, row.approx_seconds) + 1,
        )
        assert row.visits == len(values)
        assert any(
            abs(rank - row.percentile * len(values) / 100) <= 0.005 * len(values) + 1
            for rank in ranks
        )


def test_finds_all_heavy_hitter_patient_ids(spark, data_dir):
    query = """
        SELECT patient_id, count(*) AS n, sum(count(*)) OVER () AS everyone
        FROM $standardize_text WHERE patient_id IS NOT NULL GROUP BY patient_id QUALIFY n > 0.002 * everyone"""
    assert_same_rows(
        profiling.approx_heavy_patient_ids(spark, data_dir),
        run_exact_query(data_dir, query),
    )


def test_audit_sample_matches_sampling_rates_per_department_and_month(spark, data_dir):
    gold = run_exact_query(
        data_dir,
        "SELECT *, if(severity_level IN ('High', 'Critical'), 10, 50) FROM $filter_period",
    )
    sample = [tuple(row) for row in audits.audit_sample(spark, data_dir).collect()]
    assert Counter(sample) <= Counter(gold)

    stratum_sizes = defaultdict(lambda: [0, 0])
    for dataset_index, rows in enumerate([gold, sample]):
        for row in rows:
            for stratum in ("all", row[6], row[2].month):
                stratum_sizes[stratum, row[-1]][dataset_index] += 1
    for (_, weight), (population_size, sample_size) in stratum_sizes.items():
        assert (
            abs(sample_size - population_size / weight)
            <= 5 * math.sqrt(population_size / weight) + 2
        )


def test_audit_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    gold_df = Inputs(spark, awkward_dir).gold(repair_ids=False)
    sample = draw_audit_sample(gold_df, seed=7).collect()
    assert_same_rows(draw_audit_sample(gold_df.repartition(3), seed=7), sample)
    assert set(draw_audit_sample(gold_df, seed=8).collect()) != set(sample)
