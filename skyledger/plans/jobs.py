"""Entry points for request planning jobs that run on a dataset directory."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.defaults import AS_OF
from skyledger.functions.clock import HOUR
from skyledger.plans import coverage, requests, settings, sharing
from skyledger.providers import FORECAST_FEEDS
from skyledger.sources.dataset import Dataset


def forecast_request_plan(
    spark: SparkSession, data_dir: str, timesteps: Sequence[str] = FORECAST_FEEDS
) -> DataFrame:
    """Build the forecast request URL and parameters for each city, model and timestep."""
    dataset = Dataset(spark, data_dir)
    return requests.plan_forecast_requests(
        dataset.locations, dataset.endpoints, timesteps
    )


def observation_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the observation and gauge request URLs for each city."""
    dataset = Dataset(spark, data_dir)
    return requests.plan_observation_requests(dataset.locations, dataset.endpoints)


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's planned requests with its landed responses to find requests to retry."""
    dataset = Dataset(spark, data_dir)
    return coverage.check_request_coverage(
        dataset.responses, dataset.locations, dataset.endpoints
    )


def overdue_requests(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return planned requests with no successful response in the hour of ``as_of``, with their URLs and headers."""
    dataset = Dataset(spark, data_dir)
    hour_start = as_of.replace(minute=0, second=0, microsecond=0)
    return coverage.find_overdue_requests(
        dataset.responses,
        dataset.locations,
        dataset.endpoints,
        hour_start,
        hour_start + HOUR,
    )


def location_settings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report city settings that prevent forecasts, observations or rainfall from being fetched."""
    return settings.validate_location_settings(Dataset(spark, data_dir).locations)


def gauge_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities connected by shared gauges so that one collector can serve each group."""
    return sharing.group_cities_by_shared_gauges(Dataset(spark, data_dir).locations)
