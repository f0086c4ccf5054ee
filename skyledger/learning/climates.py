"""Cluster cities into climate types."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import is_within_limits
from skyledger.operators.series import observation_series
from skyledger.schemas import Table, double_columns
from skyledger.session import run_concurrently
from skyledger.sources.scratch import materialise

FEATURES = ("mean_temperature", "temperature_deviation", "mean_wind")

CLIMATE_CENTRES = Table(
    "climate_centres",
    {"cluster": "int", "cities": "bigint"} | double_columns(*FEATURES),
)

_NOISE_TOLERANCE = 1e-12
"""Standard deviations up to this value are floating-point summation noise, so the feature is treated as constant."""


def compute_climate_features(observations: DataFrame, min_rows: int = 48) -> DataFrame:
    """Compute ``FEATURES`` for cities with at least ``min_rows`` in-range temperature and wind observations."""
    return (
        observation_series(observations)
        .filter(is_within_limits("temperature") & is_within_limits("wind_speed"))
        .groupBy("city")
        .agg(
            F.count("*"),
            F.avg("temperature"),
            F.stddev_pop("temperature"),
            F.avg("wind_speed"),
        )
        .toDF("city", "rows", *FEATURES)
        .filter(F.col("rows") >= min_rows)
        .drop("rows")
    )


def cluster_climates(
    features: DataFrame, num_clusters: int = 4, num_runs: int = 4
) -> DataFrame:
    """Add a ``cluster`` label using the lowest-cost of ``num_runs`` k-means fits on the standardised features."""
    features = materialise(features)
    feature_stats = features.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    if all(stddev is None or stddev <= _NOISE_TOLERANCE for _, stddev in feature_stats):
        return features.withColumn("cluster", F.lit(0))
    standardised = (
        (F.col(name) - mean) / stddev if stddev > _NOISE_TOLERANCE else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    )
    vectors = features.withColumn("features", array_to_vector(F.array(*standardised)))
    estimators = (
        KMeans(k=num_clusters, seed=seed, maxIter=300, predictionCol="cluster")
        for seed in range(num_runs)
    )
    models = run_concurrently(
        features.sparkSession,
        (partial(estimator.fit, vectors) for estimator in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )


def compute_cluster_centres(clustered: DataFrame) -> DataFrame:
    """Build ``CLIMATE_CENTRES`` rows with each cluster's size and feature means in the original units."""
    means = (F.avg(name).alias(name) for name in FEATURES)
    return clustered.groupBy("cluster").agg(F.count("*").alias("cities"), *means)
