"""Evaluate the models on held-out data against simple baselines."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.compare import assert_same_rows
from tests.tables import encounter, create_df
from wardflow.jobs import learning
from wardflow.jobs.inputs import Inputs
from wardflow.jobs.learning import FORECAST_ORIGIN, TRAIN_CUTOFF_DATE
from wardflow.models import predictions
from wardflow.models.factors import FACTOR_COLUMNS, fit_stay_factors
from wardflow.models.forecast import forecast_demand
from wardflow.models.segments import USAGE_COLUMNS, segment_patients
from wardflow.plans import layers
from wardflow.session import materialize
from wardflow.sources.store import Table


@pytest.fixture(scope="module")
def features(spark, medium_dir):
    return learning.admission_features(spark, medium_dir)


@pytest.fixture(scope="module")
def silver(spark, medium_dir):
    return materialize(Inputs(spark, medium_dir).silver())


def collect_training_stays(features_df):
    return features_df.where(col("discharge_date") < TRAIN_CUTOFF_DATE).toPandas()


def test_readmission_risk_beats_base_rate(features, tmp_path):
    scored_pdf = predictions.score_readmission_risk(
        features, TRAIN_CUTOFF_DATE, str(tmp_path)
    ).toPandas()
    train_pdf = collect_training_stays(features)
    assert len(scored_pdf) + len(train_pdf) == features.count()
    assert scored_pdf.risk.between(0, 1).all()

    positive_scores, negative_scores = (
        scored_pdf.risk[scored_pdf.returned_30d == label].to_numpy() for label in (1, 0)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.7
    brier_score = ((scored_pdf.risk - scored_pdf.returned_30d) ** 2).mean()
    assert (
        brier_score
        < ((train_pdf.returned_30d.mean() - scored_pdf.returned_30d) ** 2).mean()
    )


def test_length_of_stay_model_beats_median_without_label_leakage(features, tmp_path):
    scored_pdf = predictions.predict_length_of_stay(
        features, TRAIN_CUTOFF_DATE, str(tmp_path)
    ).toPandas()
    baseline_mae = (
        (
            collect_training_stays(features).length_of_stay_days.median()
            - scored_pdf.length_of_stay_days
        )
        .abs()
        .mean()
    )
    assert (
        scored_pdf.predicted_los - scored_pdf.length_of_stay_days
    ).abs().mean() <= 0.9 * baseline_mae

    is_held_out = col("discharge_date") >= TRAIN_CUTOFF_DATE
    relabeled_df = features.withColumns(
        {
            name: when(is_held_out, 1).otherwise(col(name))
            for name in ("length_of_stay_days", "returned_30d")
        }
    )
    rescored_pdf = predictions.predict_length_of_stay(
        relabeled_df, TRAIN_CUTOFF_DATE, str(tmp_path)
    ).toPandas()
    assert sorted(rescored_pdf.predicted_los) == pytest.approx(
        sorted(scored_pdf.predicted_los)
    )


def test_imputed_acuity_beats_base_rate(spark, medium_dir, silver):
    scored_pdf = learning.acuity_imputation_model(spark, medium_dir).toPandas()
    gold_pdf = (
        layers.to_gold(silver)
        .select("encounter_date", "severity_level", "is_high_acuity")
        .toPandas()
    )
    train_pdf = gold_pdf[
        (gold_pdf.encounter_date < TRAIN_CUTOFF_DATE)
        & (gold_pdf.severity_level != "Unknown_Severity")
    ]
    assert len(scored_pdf) + len(train_pdf) == len(gold_pdf)

    labeled_pdf = scored_pdf[scored_pdf.severity_level != "Unknown_Severity"]
    labels = labeled_pdf.severity_level.isin(["High", "Critical"])
    baseline_brier_score = ((train_pdf.is_high_acuity.mean() - labels) ** 2).mean()
    assert (
        (labeled_pdf.high_acuity_probability - labels) ** 2
    ).mean() <= 0.9 * baseline_brier_score


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_predictions_are_finite_and_non_negative_on_edge_case_data(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    jobs = [
        learning.readmission_risk_model,
        learning.los_prediction_model,
        learning.acuity_imputation_model,
        learning.patient_segments,
        learning.demand_forecast,
        learning.los_factor_fit,
    ]
    with ThreadPoolExecutor(len(jobs)) as pool:
        for job, rows in zip(
            jobs, pool.map(lambda job: job(spark, data_dir).collect(), jobs)
        ):
            assert bool(rows) == (tables != "empty_dir"), job.__name__
            assert all(0 <= row[-1] < float("inf") for row in rows), job.__name__


def test_acuity_probability_defaults_to_half_without_training_data(spark, tmp_path):
    gold_df = layers.build_gold(
        create_df(spark, "raw_encounters", [encounter(admitted="01-08-2025")])
    )
    assert predictions.impute_acuity(gold_df, TRAIN_CUTOFF_DATE, str(tmp_path)).first()[
        -1
    ] == pytest.approx(0.5)


def test_segments_explain_most_of_the_variance(spark, medium_dir, tmp_path):
    patients_pdf = learning.patient_segments(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    log_usage = np.log1p(patients_pdf[list(USAGE_COLUMNS)])
    within_cluster_sse = (
        ((log_usage - log_usage.groupby(patients_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(patients_pdf.segment) == set(range(5))
    assert (
        within_cluster_sse
        <= 0.35 * ((log_usage - log_usage.mean()) ** 2).to_numpy().sum()
    )
    assert patients_pdf.groupby(list(USAGE_COLUMNS)).segment.nunique().max() == 1

    centroids_df = Table(spark, f"{tmp_path}/segment_means").read().drop("patients")
    assert_same_rows(
        centroids_df, log_usage.groupby(patients_pdf.segment).mean().itertuples()
    )


def test_two_distinct_usage_profiles_produce_two_segments(spark, tmp_path):
    schema = "patient_id string, " + ", ".join(
        f"{name} bigint" for name in USAGE_COLUMNS
    )
    patients_df = create_df(
        spark, schema, [("a", 9, 3, 2, 30), ("b", 1, 0, 0, 0), ("c", 1, 0, 0, 0)]
    )
    assert_same_rows(
        segment_patients(patients_df, str(tmp_path)).select("patient_id", "segment"),
        [("a", 1), ("b", 0), ("c", 0)],
    )


def test_forecast_beats_trailing_mean_without_lookahead(silver):
    forecast_df = forecast_demand(silver, FORECAST_ORIGIN)
    forecast_pdf = forecast_df.toPandas()
    history_df = silver.where(col("encounter_date") < FORECAST_ORIGIN)
    recent_counts = dict(
        history_df.where(col("encounter_date") >= FORECAST_ORIGIN - timedelta(28))
        .groupBy("department")
        .count()
        .collect()
    )
    assert len(forecast_pdf) == 28 * history_df.select("department").distinct().count()
    assert (
        forecast_pdf.actual.sum()
        == silver.where("encounter_date BETWEEN '2025-12-04' AND '2025-12-31'").count()
    )
    baseline_error = (
        (forecast_pdf.department.map(recent_counts) / 28 - forecast_pdf.actual)
        .abs()
        .sum()
    )
    assert (
        forecast_pdf.forecast - forecast_pdf.actual
    ).abs().sum() <= 0.95 * baseline_error
    assert_same_rows(
        forecast_demand(history_df, FORECAST_ORIGIN).drop("actual"),
        forecast_df.drop("actual"),
    )


def assert_fitted_totals_match(fit_df):
    fit_pdf = fit_df.toPandas()
    assert (fit_pdf.fitted_bed_days >= 0).all()
    for name in FACTOR_COLUMNS:
        totals = fit_pdf.groupby(name)[["observed_bed_days", "fitted_bed_days"]].sum()
        assert totals.fitted_bed_days.tolist() == pytest.approx(
            totals.observed_bed_days.tolist(), rel=1e-4, abs=0.01
        )
    return fit_pdf


def test_fitted_length_of_stay_is_product_of_three_factors(silver):
    fit_pdf = assert_fitted_totals_match(fit_stay_factors(layers.to_gold(silver)))
    design_matrix = np.column_stack(
        [
            fit_pdf[name] == level
            for name in FACTOR_COLUMNS
            for level in fit_pdf[name].unique()
        ]
    ).astype(float)
    log_mean_los = np.log(fit_pdf.fitted_bed_days / fit_pdf.stays).to_numpy()
    assert design_matrix @ np.linalg.lstsq(design_matrix, log_mean_los)[
        0
    ] == pytest.approx(log_mean_los)


def test_fit_converges_when_factors_tend_to_zero_or_infinity(spark, awkward_dir):
    rows = [
        encounter(department="ICU", diagnosis="cva", discharged="09-03-2025"),
        encounter(department="ICU", diagnosis="copd"),
        encounter(
            department="Surgery",
            diagnosis="copd",
            admitted="01-03-25",
            discharged="01-03-2025",
            on="01-03-2025",
        ),
        encounter(department="paeds", diagnosis="copd"),
    ]
    assert_fitted_totals_match(
        fit_stay_factors(layers.build_gold(create_df(spark, "raw_encounters", rows)))
    )
    assert_fitted_totals_match(learning.los_factor_fit(spark, awkward_dir))


def test_fit_raises_when_not_converged(silver):
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_stay_factors(layers.to_gold(silver), max_steps=1)


@pytest.mark.parametrize(
    ("discharged", "fitted"), [([], []), (["01-03-2025"], [0]), (["04-03-2025"], [3])]
)
def test_fit_is_exact_for_empty_or_single_row_input(spark, discharged, fitted):
    gold_df = layers.build_gold(
        create_df(
            spark, "raw_encounters", [encounter(discharged=day) for day in discharged]
        )
    )
    assert [
        row.fitted_bed_days for row in fit_stay_factors(gold_df).collect()
    ] == pytest.approx(fitted, abs=0.01)
