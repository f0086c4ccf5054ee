"""Extract rain gauge readings and aggregate them by station and city."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import array_sum
from skyledger.functions.parsing import day_first_time, is_finite, utc_time
from skyledger.ingest.attempts import is_successful_attempt
from skyledger.ingest.bodies import (
    filter_valid_requests,
    decode_bodies,
    explode_records,
    series,
)
from skyledger.ingest.locations import route_stations
from skyledger.operators.columns import with_column_no_pushdown
from skyledger.operators.joins import broadcast_if_small
from skyledger.providers import NETWORK_BY_COUNTRY, RAINFALL, SEPA

GAUGE_KEY = ("provider", "station_id")
"""Composite key for a gauge. Station IDs are only unique within a provider's network."""


def is_gauge_request() -> Column:
    """Return a predicate that matches rainfall requests to a known gauge network."""
    return (F.col("feed") == RAINFALL) & F.col("provider").isin(
        *NETWORK_BY_COUNTRY.values()
    )


def with_reading_times(responses: DataFrame) -> DataFrame:
    """Decode gauge response bodies and add ``reading_times``, an array of UTC timestamps (null where unparseable)."""
    timestamps = F.when(
        F.col("provider") == SEPA, F.transform("content.times", day_first_time)
    )
    timestamps = timestamps.otherwise(F.transform("content.times", utc_time))
    return with_column_no_pushdown(
        decode_bodies(responses), "reading_times", timestamps
    )


def extract_valid_readings(responses: DataFrame) -> DataFrame:
    """Extract all valid readings from successful gauge responses, without deduplicating.

    A valid reading has a parseable timestamp and a finite, non-negative value. Invalid readings are dropped
    individually, so the rest of the response is kept.
    """
    successful = responses.filter(
        is_gauge_request() & is_successful_attempt() & F.col("station_id").isNotNull()
    )
    return (
        explode_records(
            with_reading_times(successful), RAINFALL, reading_time="reading_times"
        )
        .filter(
            F.col("reading_time").isNotNull()
            & is_finite(F.col("rainfall"))
            & (F.col("rainfall") >= 0)
        )
        .select(*GAUGE_KEY, "reading_time", "rainfall", "run_ts")
    )


def extract_reading_lists(responses: DataFrame) -> DataFrame:
    """Extract each successful gauge request's ``readings`` array, if non-empty. Non-finite values become null."""
    cleaned_readings = F.transform(
        series(RAINFALL, "rainfall"), lambda value: F.when(is_finite(value), value)
    )
    return (
        decode_bodies(responses.filter(is_gauge_request() & is_successful_attempt()))
        .groupBy("run_ts", "city", *GAUGE_KEY)
        .agg(F.min_by(cleaned_readings, "attempt").alias("readings"))
        .filter(F.array_size("readings") > 0)
    )


def get_last_readings(validated: DataFrame) -> DataFrame:
    """Return each gauge's last ``readings`` by position (up to four), provided they are all numeric."""
    readings = series(RAINFALL, "rainfall").alias("readings")
    return filter_valid_requests(validated, RAINFALL).select(
        "run_ts", "city", *GAUGE_KEY, readings
    )


def station_rain_stats(validated: DataFrame) -> DataFrame:
    """Compute the count, maximum, minimum and mean of each gauge's last readings per run."""
    readings = F.col("readings")
    return get_last_readings(validated).select(
        "run_ts",
        "city",
        *GAUGE_KEY,
        F.size(readings).alias("readings"),
        F.array_max(readings).alias("max_rainfall"),
        F.array_min(readings).alias("min_rainfall"),
        (array_sum(readings) / F.size(readings)).alias("avg_rainfall"),
    )


def city_rain_stats(validated: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the maximum, minimum and mean rainfall across each city's configured gauges per run.

    The mean averages the per-gauge means without weighting by reading count. A gauge listed twice counts twice.
    """
    return (
        station_rain_stats(validated)
        .join(broadcast_if_small(route_stations(locations)), ["city", *GAUGE_KEY])
        .groupBy("run_ts", "city")
        .agg(
            F.max("max_rainfall").alias("max_rainfall"),
            F.min("min_rainfall").alias("min_rainfall"),
            F.avg("avg_rainfall").alias("avg_rainfall"),
        )
    )
