"""Patient segmentation by hospital utilization."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, lit, log1p

from wardflow.functions.tallies import weighted_mean
from wardflow.session import materialize
from wardflow.sources.store import publish_table

USAGE_COLUMNS = ("encounters", "emergencies", "stays", "bed_days")

# A poor initialization can waste several clusters on a few placeholder patients, so keep the best of several runs.
NUM_RESTARTS = 3


def segment_patients(
    patients_df: DataFrame, means_path: str, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each patient to a k-means segment of their log-scaled usage, and publish the segment means.

    Most patients share their four usage counts with many others, so k-means runs on the distinct
    points, weighted by patient count. Segments are numbered from lowest to highest usage.
    """
    patients_df = materialize(patients_df.select("patient_id", *USAGE_COLUMNS))
    points_df = materialize(patients_df.groupBy(*USAGE_COLUMNS).count())
    num_clusters = min(num_segments, points_df.count())
    model = (
        _fit_best_kmeans(points_df, num_clusters, seed) if num_clusters > 1 else None
    )

    mean_exprs = [
        weighted_mean(log1p(name)).alias(f"mean_log_{name}") for name in USAGE_COLUMNS
    ]
    publish_table(
        _assign_segments(points_df, model)
        .groupBy("segment")
        .agg(F.sum("count").alias("patients"), *mean_exprs),
        means_path,
    )
    return _assign_segments(patients_df, model)


def _add_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(array(*[log1p(name) for name in USAGE_COLUMNS]))
    )


def _fit_best_kmeans(points_df: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    features_df = _add_feature_vector(points_df)
    models = [
        KMeans(k=num_clusters, seed=seed + run, weightCol="count", tol=0.01).fit(
            features_df
        )
        for run in range(NUM_RESTARTS)
    ]
    return min(models, key=lambda model: model.summary.trainingCost)


def _assign_segments(df: DataFrame, model: KMeansModel | None) -> DataFrame:
    if model is None:
        return df.withColumn("segment", lit(0))
    clusters_by_usage = np.argsort(
        [centroid.sum() for centroid in model.clusterCenters()]
    )
    segment = get(lit(np.argsort(clusters_by_usage).tolist()), "prediction")
    return model.transform(_add_feature_vector(df)).select(
        *df.columns, segment.alias("segment")
    )
