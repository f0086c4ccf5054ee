"""Entry points for running verification reports on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.dataset import Dataset
from skyledger.verification import rain, ranking, temperature, wind
from skyledger.verification.pairs import forecast_pairs


def _load_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return forecast_pairs(data.hourly_forecast, data.observations)


def temperature_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's hourly temperature error by lead time."""
    return temperature.compute_error_by_lead(_load_pairs(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's temperature error quantiles by lead time."""
    return temperature.estimate_error_quantiles(_load_pairs(spark, data_dir))


def error_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's temperature error with a confidence interval clustered by city and day."""
    return temperature.compute_error_confidence_intervals(_load_pairs(spark, data_dir))


def worst_forecast_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's 20 largest temperature errors per day."""
    return temperature.find_largest_errors(_load_pairs(spark, data_dir))


def skill_over_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model against a persistence baseline that carries the last observed temperature forward."""
    return temperature.compute_skill_over_persistence(
        _load_pairs(spark, data_dir), Dataset(spark, data_dir).observations
    )


def ensemble_crps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the models as an ensemble, reporting its spread and error."""
    return temperature.compute_ensemble_scores(_load_pairs(spark, data_dir))


def daily_extremes_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily minimum and maximum temperature forecasts with the observed extremes."""
    data = Dataset(spark, data_dir)
    return temperature.compute_daily_extremes_error(
        data.daily_forecast, data.observations
    )


def wind_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's wind speed and direction errors by lead time."""
    data = Dataset(spark, data_dir)
    return wind.compute_wind_error_by_lead(data.hourly_forecast, data.observations)


def rain_brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Brier scores for each model's rain probabilities against gauge readings."""
    return rain.compute_brier_scores(_load_pairs(spark, data_dir))


def rain_reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed rain frequency in each forecast probability band."""
    return rain.build_reliability_table(_load_pairs(spark, data_dir))


def rain_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit and false-alarm rates at every probability threshold."""
    return rain.compute_roc_curves(_load_pairs(spark, data_dir))


def rain_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rain forecast hits, misses and false alarms per city and model."""
    return rain.build_contingency_table(_load_pairs(spark, data_dir))


def daily_rain_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's daily rain volumes with daily gauge totals, by lead time."""
    data = Dataset(spark, data_dir)
    return rain.compute_daily_rain_error(
        data.daily_forecast, data.gauge_readings, data.locations
    )


def best_model_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models in each city on the cases they all share."""
    return ranking.rank_models(_load_pairs(spark, data_dir))


def model_strength_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate the models in each city from pairwise comparisons."""
    return ranking.estimate_model_strengths(_load_pairs(spark, data_dir))
