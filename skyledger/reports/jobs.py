"""Weather report jobs over a dataset directory. Jobs that persist a table write it under ``out_dir``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.defaults import AS_OF
from skyledger.reports import conditions, grid, outlook, rain_areas, vintages
from skyledger.sources.dataset import Dataset


def latest_daily_outlook(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the four models' latest forecasts for each city and upcoming day, pivoted by model."""
    return outlook.build_daily_outlook(
        Dataset(spark, data_dir).daily_forecast, as_of.date()
    )


def model_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the consensus and spread of the models' latest hourly forecasts."""
    return outlook.compute_model_consensus(Dataset(spark, data_dir).hourly_forecast)


def forecast_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of frost, heavy rain and gale in the latest hourly forecasts."""
    return outlook.build_forecast_warnings(Dataset(spark, data_dir).hourly_forecast)


def forecast_change_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the versions of each daily forecast with their effective periods."""
    dataset = Dataset(spark, data_dir)
    versions = vintages.forecast_versions(dataset.daily_forecast)
    return dataset.warehouse(out_dir).publish(vintages.FORECAST_VERSIONS, versions)


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's revisions to its daily maximum temperature forecasts."""
    return vintages.summarise_forecast_revisions(
        Dataset(spark, data_dir).daily_forecast
    )


def point_in_time_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation to every model's forecast as of six hours earlier."""
    dataset = Dataset(spark, data_dir)
    return vintages.join_point_in_time_forecasts(
        dataset.observations, dataset.hourly_forecast
    )


def daily_hourly_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily forecast with the hourly forecast from the same model and vintage."""
    dataset = Dataset(spark, data_dir)
    return vintages.check_daily_hourly_consistency(
        dataset.hourly_forecast, dataset.daily_forecast
    )


def fill_observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's temperatures to an hourly series, interpolating short gaps."""
    return conditions.resample_hourly_temperatures(
        Dataset(spark, data_dir).observations
    )


def daily_observation_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store one summary per city and day, kept beyond the observation retention period."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(out_dir)
    conditions.store_daily_summary(warehouse, dataset.observations)
    return warehouse.read(conditions.DAILY_SUMMARY)


def rolling_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour temperature and rainfall aggregates for each observation."""
    return conditions.compute_rolling_conditions(Dataset(spark, data_dir).observations)


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's distribution of observed wind by direction and speed."""
    return conditions.compute_wind_rose(Dataset(spark, data_dir).observations)


def country_weather_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observations by country and day, with subtotals and a grand total."""
    dataset = Dataset(spark, data_dir)
    return conditions.compute_country_rollup(dataset.observations, dataset.locations)


def temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the cities' daily mean temperatures onto a quarter-degree grid."""
    dataset = Dataset(spark, data_dir)
    return grid.interpolate_temperature_grid(dataset.observations, dataset.locations)


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wet grid cells that are connected in space and time into rain systems."""
    dataset = Dataset(spark, data_dir)
    return rain_areas.label_rain_systems(dataset.observations, dataset.locations)


def rain_system_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track rain areas from hour to hour through splits and merges, with speed and heading."""
    dataset = Dataset(spark, data_dir)
    return rain_areas.track_rain_areas(dataset.observations, dataset.locations)
