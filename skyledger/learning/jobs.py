"""Modelling job entry points. Each job reads a dataset directory and writes any fitted models under ``out_dir``.

The predictive jobs train on dates before ``holdout_start`` and return predictions alongside the observed values
for that date onwards.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.defaults import HOLDOUT_START
from skyledger.functions.clock import DAY
from skyledger.learning import (
    analogs,
    calibration,
    climates,
    nowcast,
    robust_fit,
    temperature,
)
from skyledger.sources.dataset import Dataset
from skyledger.sources.scratch import staged
from skyledger.sources.warehouse import Warehouse
from skyledger.verification.pairs import forecast_pairs, temperature_pairs

_PAIR_COLUMNS = (
    "city",
    "model",
    "forecast_taken",
    "valid_at",
    "forecast_temperature",
    "observed_temperature",
)


def _fit_and_hold_out(
    dataset: Dataset,
    out_dir: str | None,
    holdout_start: date,
    fit: Callable[[Warehouse, DataFrame], None],
) -> tuple[Warehouse, DataFrame]:
    """Fit on the training pairs and return the warehouse and holdout pairs. Each split is filtered at scan time."""
    is_training = F.col("valid_date") < holdout_start
    training, holdout = (
        temperature_pairs(
            forecast_pairs(
                dataset.hourly_forecast.filter(in_split),
                dataset.observations.filter(in_split),
            )
        )
        for in_split in (is_training, ~is_training)
    )
    warehouse = dataset.warehouse(out_dir)
    with staged(training.select(*_PAIR_COLUMNS[:4], "error")) as staged_training:
        fit(warehouse, staged_training)
    return warehouse, holdout.select(*_PAIR_COLUMNS)


def temperature_bias_correction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Estimate each model's local temperature bias and correct the holdout forecasts."""
    fit_result = _fit_and_hold_out(
        Dataset(spark, data_dir), out_dir, holdout_start, temperature.fit_bias
    )
    return temperature.correct_bias(*fit_result)


def temperature_prediction_intervals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Estimate an 80% prediction interval for each hourly temperature forecast."""
    fit_result = _fit_and_hold_out(
        Dataset(spark, data_dir),
        out_dir,
        holdout_start,
        temperature.fit_bias_and_spread,
    )
    return temperature.predict_intervals(*fit_result)


def model_blend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Blend temperature forecasts from two or more models to improve on their unweighted mean."""
    fit_result = _fit_and_hold_out(
        Dataset(spark, data_dir),
        out_dir,
        holdout_start,
        temperature.fit_bias_and_spread,
    )
    blended = temperature.blend_forecasts(*fit_result, "observed_temperature").filter(
        F.col("models") >= 2
    )
    temperature_cols = (
        "mean_temperature",
        "observed_temperature",
        "blended_temperature",
    )
    return blended.select(
        "city", "forecast_taken", "valid_at", "models", *temperature_cols
    )


def rain_nowcast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Predict the probability of rain at each city's gauges one hour ahead, using only observations."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(out_dir)
    valid_date = F.col("valid_date")
    nowcast.fit_nowcast(
        warehouse,
        nowcast.build_rain_features(
            dataset.observations.filter(valid_date < holdout_start)
        ),
    )
    features = nowcast.build_rain_features(
        dataset.observations.filter(valid_date >= holdout_start - DAY)
    )
    holdout = features.filter(
        (F.col("observed_at").cast("date") >= holdout_start)
        & F.col("wet_next").isNotNull()
    )
    return nowcast.predict_rain(warehouse, holdout).select(
        "city", "observed_at", "wet_now", "wet_next", "wet_chance"
    )


def rain_probability_calibration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Calibrate each model's forecast rain probability against the observed frequency of rain."""
    dataset = Dataset(spark, data_dir)
    calibrated = calibration.calibrate_rain_probability(
        forecast_pairs(dataset.hourly_forecast, dataset.observations)
    )
    return dataset.warehouse(out_dir).publish(calibration.RAIN_CALIBRATION, calibrated)


def robust_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress observed on forecast temperature per city and model, using a fit that is robust to sensor faults."""
    dataset = Dataset(spark, data_dir)
    return robust_fit.fit_robust_regressions(
        forecast_pairs(dataset.hourly_forecast, dataset.observations)
    )


def city_climate_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster cities into four climate types and save the cluster centres."""
    dataset = Dataset(spark, data_dir)
    clustered = climates.cluster_climates(
        climates.compute_climate_features(dataset.observations)
    )
    dataset.warehouse(out_dir).publish(
        climates.CLIMATE_CENTRES, climates.compute_cluster_centres(clustered)
    )
    return clustered


def analog_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city and day, find the five earlier days in any city with the most similar temperature profiles."""
    return analogs.find_analog_days(Dataset(spark, data_dir).observations)
