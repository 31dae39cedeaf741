"""Jobs for feature engineering, model training and scoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardflow.analytics.patients import summarize_patients
from wardflow.config import STANDARD_RULES, Rules
from wardflow.jobs.inputs import DataDir, Inputs
from wardflow.models import features, predictions
from wardflow.models.factors import fit_stay_factors
from wardflow.models.forecast import forecast_demand
from wardflow.models.segments import segment_patients
from wardflow.session import resolve_output_dir
from wardflow.sources.store import publish_table

TRAIN_CUTOFF_DATE = date(2025, 7, 1)
FORECAST_ORIGIN = date(2025, 12, 4)


def _load_features(spark: SparkSession, data_dir: DataDir, rules: Rules) -> DataFrame:
    inputs = Inputs(spark, data_dir, rules)
    return features.admission_features(inputs.silver(), inputs.register(), rules)


def admission_features(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Publish one row per stay with prior patient history features and a readmission label."""
    return publish_table(
        _load_features(spark, data_dir, rules),
        f"{resolve_output_dir(spark, out_dir)}/admission_features",
    )


def readmission_risk_model(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    train_before: date = TRAIN_CUTOFF_DATE,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Train a readmission risk model on stays before ``train_before`` and score later stays."""
    model_path = f"{resolve_output_dir(spark, out_dir)}/readmission_risk_model"
    return predictions.score_readmission_risk(
        _load_features(spark, data_dir, rules), train_before, model_path
    )


def los_prediction_model(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    train_before: date = TRAIN_CUTOFF_DATE,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Train a length-of-stay model on stays before ``train_before`` and score later stays."""
    model_path = f"{resolve_output_dir(spark, out_dir)}/los_prediction_model"
    return predictions.predict_length_of_stay(
        _load_features(spark, data_dir, rules), train_before, model_path
    )


def acuity_imputation_model(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    train_before: date = TRAIN_CUTOFF_DATE,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Estimate the probability of high acuity for encounters with unknown severity."""
    model_path = f"{resolve_output_dir(spark, out_dir)}/acuity_imputation_model"
    return predictions.impute_acuity(
        Inputs(spark, data_dir, rules).gold(), train_before, model_path
    )


def los_factor_fit(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Estimate the separate effects of department, diagnosis and severity on length of stay."""
    return fit_stay_factors(Inputs(spark, data_dir, rules).gold(repair_ids=False))


def patient_segments(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Cluster patients into five segments by hospital utilization."""
    patients_df = summarize_patients(
        Inputs(spark, data_dir, rules).gold(repair_ids=False)
    )
    return segment_patients(
        patients_df, f"{resolve_output_dir(spark, out_dir)}/segment_means"
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: DataDir,
    origin: date = FORECAST_ORIGIN,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Forecast daily encounters per department over a four-week horizon, alongside the actuals."""
    return forecast_demand(
        Inputs(spark, data_dir, rules).silver(repair_ids=False), origin
    )
