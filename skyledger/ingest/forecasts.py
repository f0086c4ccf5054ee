"""Build rows for the hourly and daily forecast tables from the validated requests of all four models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, split_timestamp, floor_to, count_whole_units
from skyledger.functions.parsing import utc_time
from skyledger.functions.wind import KMH_PER_MS
from skyledger.ingest.bodies import filter_valid_requests, explode_records
from skyledger.operators.joins import broadcast_if_small
from skyledger.providers import DAILY, HOURLY
from skyledger.schemas import DAILY_MEASURES, HOURLY_MEASURES

_RECORD_KEY = ("run_ts", "city", "model", "record_no")


def add_provenance(requests: DataFrame) -> DataFrame:
    """Add ``model`` (the provider) and ``forecast_taken`` (the fetch time, truncated to the hour)."""
    return requests.withColumns(
        {"model": F.col("provider"), "forecast_taken": floor_to(F.col("run_ts"), HOUR)}
    )


def _explode_forecast_records(
    validated_df: DataFrame, feed: str, **extra_arrays: str
) -> DataFrame:
    return explode_records(
        add_provenance(filter_valid_requests(validated_df, feed)),
        feed,
        moment="moments",
        **extra_arrays,
    )


def build_hourly_rows(validated_df: DataFrame) -> DataFrame:
    """Build one row per forecast hour, in the provider's own time zone and units."""
    return _explode_forecast_records(validated_df, HOURLY).select(
        *_RECORD_KEY,
        "forecast_taken",
        *split_timestamp(F.col("moment")),
        *HOURLY_MEASURES,
    )


def build_daily_rows(validated_df: DataFrame) -> DataFrame:
    """Build one row per forecast day, using the larger of the day and night rain probabilities if both exist."""
    return (
        _explode_forecast_records(validated_df, DAILY)
        .withColumn(
            "rain_probability", F.greatest("rain_probability", "night_rain_probability")
        )
        .select(
            *_RECORD_KEY,
            "forecast_taken",
            F.col("moment").cast("date").alias("valid_date"),
            *DAILY_MEASURES,
        )
    )


def build_harmonised_hourly_rows(
    validated_df: DataFrame, endpoints: DataFrame
) -> DataFrame:
    """Build hourly forecasts normalised to UTC and m/s, so that models can be compared hour by hour.

    Offsets are applied rather than dropped, so the local hour repeated when DST ends maps to two UTC timestamps.
    """
    wind_units = endpoints.filter(F.col("feed") == HOURLY).select(
        "provider", "wind_unit"
    )
    speed = F.col("wind_speed")
    return (
        _explode_forecast_records(
            validated_df.join(broadcast_if_small(wind_units), "provider", "left"),
            HOURLY,
            time="content.times",
        )
        .filter(F.col("moment").isNotNull())
        .withColumn("valid_utc", utc_time(F.col("time")))
        .select(
            *_RECORD_KEY,
            "valid_utc",
            count_whole_units(HOUR, F.col("valid_utc") - F.col("forecast_taken"))
            .cast("int")
            .alias("lead_hours"),
            "temperature",
            F.when(F.col("wind_unit") == "km/h", speed / KMH_PER_MS)
            .otherwise(speed)
            .alias("wind_speed_ms"),
        )
    )
