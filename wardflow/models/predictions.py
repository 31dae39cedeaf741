"""Models that train on rows before a cutoff date and score the remaining rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    least,
    lit,
    log1p,
)

from wardflow.analytics.returns import age_band
from wardflow.config import PLACEHOLDERS
from wardflow.models.features import HISTORY_COUNT_COLUMNS, LOOK_BACK_DAYS
from wardflow.models.regression import (
    build_linear_pipeline,
    load_model,
    save_model,
    add_categorical_levels,
)
from wardflow.operators.cleaning import stay_days
from wardflow.schemas import LABEL_COLUMNS
from wardflow.session import materialize

_RIDGE_PENALTY = 1e-3


def _train_and_score(
    df: DataFrame,
    is_training: Column,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    family: str,
    model_path: str,
) -> DataFrame:
    """Fit ``target`` on the training rows, save the model, then reload it and score the remaining rows."""
    df, level_cols = add_categorical_levels(materialize(df), categorical_cols)
    # Aggregate rows with identical features into one row weighted by count, which gives the same fit.
    grouped = df.filter(is_training).groupBy(*level_cols, *numeric_cols)
    train_df = grouped.agg(avg("target").alias("target"), count("*").alias("weight"))
    # A half-weight pseudo-observation per outcome keeps the fit defined when the training data is empty or constant.
    prior_df = df.sparkSession.range(2, numPartitions=1).selectExpr(
        *[f"'prior' AS {name}" for name in level_cols],
        *[f"0D AS {name}" for name in numeric_cols],
        "id AS target",
        "0.5D AS weight",
    )
    pipeline = build_linear_pipeline(
        level_cols,
        numeric_cols,
        family=family,
        weightCol="weight",
        regParam=_RIDGE_PENALTY,
        tol=1e-3,
    )
    save_model(
        df.sparkSession,
        pipeline.fit(materialize(train_df.unionByName(prior_df))),
        model_path,
    )
    return load_model(df.sparkSession, model_path).transform(df.filter(~is_training))


_STAY_CATEGORICAL_FEATURES = (*LABEL_COLUMNS, "age_band")
_STAY_NUMERIC_FEATURES = (
    *[f"log_{name}" for name in HISTORY_COUNT_COLUMNS],
    "log_days_away",
)


def _add_model_inputs(features_df: DataFrame) -> DataFrame:
    """Add the model inputs. Log scaling keeps the huge counts of placeholder patients from dominating the fit."""
    capped_days = least("days_since_discharge", lit(LOOK_BACK_DAYS))
    log_counts = {f"log_{name}": log1p(name) for name in HISTORY_COUNT_COLUMNS}
    return features_df.withColumns(
        log_counts
        | {"log_days_away": log1p(capped_days), "age_band": age_band(col("age_years"))}
    )


def score_readmission_risk(
    features_df: DataFrame, train_before: date, model_path: str
) -> DataFrame:
    """Predict the 30-day readmission ``risk`` of each stay discharged on or after ``train_before``."""
    input_df = _add_model_inputs(features_df).withColumns(
        {"log_stay": log1p("length_of_stay_days"), "target": col("returned_30d")}
    )
    is_training = col("discharge_date") < lit(train_before)
    scored_df = _train_and_score(
        input_df,
        is_training,
        _STAY_CATEGORICAL_FEATURES,
        [*_STAY_NUMERIC_FEATURES, "log_stay"],
        "binomial",
        model_path,
    )
    return scored_df.selectExpr(
        "encounter_id",
        "patient_id",
        "admission_date",
        "discharge_date",
        "returned_30d",
        "prediction AS risk",
    )


def predict_length_of_stay(
    features_df: DataFrame, train_before: date, model_path: str
) -> DataFrame:
    """Predict length of stay from admission-time features for stays discharged on or after ``train_before``.

    Length of stay is long-tailed, so the target is log-transformed, which estimates the median rather than the mean.
    """
    input_df = _add_model_inputs(features_df).withColumn(
        "target", log1p("length_of_stay_days")
    )
    is_training = col("discharge_date") < lit(train_before)
    scored_df = _train_and_score(
        input_df,
        is_training,
        _STAY_CATEGORICAL_FEATURES,
        _STAY_NUMERIC_FEATURES,
        "gaussian",
        model_path,
    )
    return scored_df.selectExpr(
        "encounter_id",
        "patient_id",
        "admission_date",
        "length_of_stay_days",
        "greatest(expm1(prediction), 0D) AS predicted_los",
    )


def impute_acuity(gold_df: DataFrame, train_before: date, model_path: str) -> DataFrame:
    """Predict the probability of high acuity for encounters of unknown severity or dated on or after ``train_before``."""
    input_df = gold_df.withColumns(
        {
            "setting": concat_ws("/", "department", "encounter_type"),
            "log_stay": log1p(
                least(coalesce(stay_days(), lit(0)), lit(LOOK_BACK_DAYS))
            ),
            "target": col("is_high_acuity"),
        }
    )
    has_severity = col("severity_level") != PLACEHOLDERS["severity_level"]
    is_training = has_severity & (col("encounter_date") < lit(train_before))
    scored_df = _train_and_score(
        input_df,
        is_training,
        ["setting", "primary_diagnosis"],
        ["log_stay"],
        "binomial",
        model_path,
    )
    return scored_df.selectExpr(
        "encounter_id",
        "patient_id",
        "encounter_date",
        "severity_level",
        "prediction AS high_acuity_probability",
    )
