"""Job entry points that build monitoring reports from a dataset directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.defaults import AS_OF
from skyledger.monitoring import gauges, payloads, providers, quality, sensors
from skyledger.schemas import DAILY_FORECAST, HOURLY_FORECAST
from skyledger.sources.dataset import Dataset


def provider_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report success rate, retries and throttling per provider and hour."""
    return providers.compute_provider_reliability(Dataset(spark, data_dir).responses)


def provider_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive runs in which a city's feed or gauge returned no successful response."""
    return providers.detect_provider_outages(Dataset(spark, data_dir).responses)


def run_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's duration against the five-minute limit and count requests that exhausted their retries."""
    return providers.audit_run_times(Dataset(spark, data_dir).responses)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per provider, hourly and overall."""
    return providers.estimate_latency_percentiles(Dataset(spark, data_dir).responses)


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types in provider payloads to detect schema drift."""
    return payloads.profile_payload_fields(Dataset(spark, data_dir).responses)


def unchanged_forecast_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polls that returned the same forecast as the previous poll."""
    return payloads.count_unchanged_polls(Dataset(spark, data_dir).responses)


def gauge_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each gauge's last readings by position are not its latest by timestamp."""
    return gauges.audit_gauge_order(Dataset(spark, data_dir).responses)


def gauge_peer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each gauge with the others in its city to find blocked or over-reading gauges."""
    dataset = Dataset(spark, data_dir)
    return gauges.compare_gauges_to_peers(dataset.responses, dataset.locations)


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a city has no observations."""
    return sensors.find_observation_gaps(Dataset(spark, data_dir).observations)


def sensor_fault_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag out-of-range values, spikes and stuck values in temperature observations."""
    return sensors.detect_sensor_faults(Dataset(spark, data_dir).observations)


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observed temperatures that are outliers relative to the five nearest cities."""
    dataset = Dataset(spark, data_dir)
    return sensors.detect_neighbour_outliers(dataset.observations, dataset.locations)


def table_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls and out-of-range values for every measure in the three weather tables."""
    return quality.build_quality_report(Dataset(spark, data_dir).weather_tables())


def approx_forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of cities and city-hours covered by each model's vintages."""
    return quality.estimate_forecast_coverage(Dataset(spark, data_dir).hourly_forecast)


def forecast_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the age of the latest stored forecast per city and model."""
    dataset = Dataset(spark, data_dir)
    forecasts = {
        table: dataset.stored(table) for table in (HOURLY_FORECAST, DAILY_FORECAST)
    }
    return quality.check_forecast_freshness(forecasts, dataset.locations, as_of)
