"""Generalized linear models over categorical and numeric features, fitted by Spark ML in a few passes."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from wardflow.sources.files import Folder


def add_categorical_levels(
    df: DataFrame, categorical_cols: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add a non-null, non-empty copy of each categorical column, as Spark's encoders require.

    Returns the DataFrame and the names of the new columns.
    """
    level_exprs = {
        f"{name}_level": concat_ws("=", lit(name), name) for name in categorical_cols
    }
    return df.withColumns(level_exprs), list(level_exprs)


def build_linear_pipeline(
    categorical_cols: Sequence[str], numeric_cols: Sequence[str], **glm_params
) -> Pipeline:
    """Build a GLM pipeline for ``target`` with one coefficient per category and per numeric feature.

    Its ``prediction`` is the expected value of the target. Categories unseen in training have no effect.
    """
    index_cols, vector_cols = (
        [f"{name}_{suffix}" for name in categorical_cols]
        for suffix in ("index", "vector")
    )
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=list(categorical_cols),
                outputCols=index_cols,
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
            VectorAssembler(
                inputCols=[*vector_cols, *numeric_cols], outputCol="features"
            ),
            GeneralizedLinearRegression(labelCol="target", **glm_params),
        ]
    )


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Atomically publish ``model`` as the latest version under ``path``, retaining earlier versions."""
    model_id = uuid.uuid4().hex
    model.save(f"{path}/models/{model_id}")
    versions_dir = Folder(spark, f"{path}/versions")
    versions_dir.publish_text(f"{len(versions_dir.names()) + 1:010d}", model_id)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model version saved under ``path``."""
    versions_dir = Folder(spark, f"{path}/versions")
    versions = versions_dir.names()
    if not versions:
        raise FileNotFoundError(f"no model has been saved at {path}")
    return PipelineModel.load(f"{path}/models/{versions_dir.read_text(versions[-1])}")
