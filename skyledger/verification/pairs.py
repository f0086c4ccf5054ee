"""Forecast-observation pairs, the input to every score and model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, count_whole_units
from skyledger.functions.measures import band, is_within_limits, round_for_output
from skyledger.operators.series import get_hourly_vintages, observation_series

CASE_KEY = ("city", "valid_at", "forecast_taken")
"""Columns identifying a forecast case across models. A case has at most one pair per model."""


def _prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    shared_columns = ("id", "run_ts", "temperature", "wind_speed", "wind_direction")
    return df.withColumnsRenamed({name: f"{prefix}_{name}" for name in shared_columns})


def forecast_pairs(
    hourly_forecast: DataFrame, observations: DataFrame, shuffle_once: bool = False
) -> DataFrame:
    """Join hourly forecasts with a non-negative lead time to observations on city and valid time.

    Timestamps are compared as stored. Both sides are deduplicated by key before the join, so frequently
    polled cities neither bias the scores nor skew the tasks. Columns present on both sides are prefixed
    with ``forecast_`` or ``observed_``; columns the caller does not use are pruned.

    ``shuffle_once`` reuses the join's shuffle for deduplication, which moves less data unless most rows are duplicates.
    """
    join_keys = ["city", "valid_at"]
    partition_keys = join_keys if shuffle_once else ()
    forecasts = get_hourly_vintages(hourly_forecast, partition_keys).filter(
        F.col("valid_at") >= F.col("forecast_taken")
    )
    # Force a sort-merge join: neither side is broadcast, and grouping the output by case needs no further shuffle.
    observed = observation_series(observations, partition_keys).hint("merge")
    return (
        _prefix_columns(forecasts, "forecast")
        .join(_prefix_columns(observed, "observed"), join_keys)
        .withColumns(
            {"valid_date": F.col("valid_at").cast("date"), "lead_hours": lead_hours()}
        )
    )


def temperature_pairs(pairs: DataFrame) -> DataFrame:
    """Filter to pairs with both temperatures in range, and add ``error`` (forecast minus observed)."""
    valid_pairs = pairs.filter(
        is_within_limits("forecast_temperature")
        & is_within_limits("observed_temperature")
    )
    return valid_pairs.withColumn(
        "error", F.col("forecast_temperature") - F.col("observed_temperature")
    )


def get_probability_pairs(pairs: DataFrame) -> DataFrame:
    """Filter to pairs with a valid rain probability and a gauge reading, and flag observed rain as ``wet``."""
    valid_pairs = pairs.filter(
        is_within_limits("rain_probability") & F.col("max_rainfall").isNotNull()
    )
    return valid_pairs.withColumn("wet", F.col("max_rainfall") > 0)


def lead_hours() -> Column:
    """Return the lead time in whole hours from ``forecast_taken`` to ``valid_at``."""
    return count_whole_units(HOUR, F.col("valid_at") - F.col("forecast_taken")).cast(
        "int"
    )


def lead_band() -> Column:
    """Bucket the lead time into six-hour bands."""
    return band(lead_hours(), 6).cast("int").alias("lead_band")


def error_aggregates() -> list[Column]:
    """Return aggregate expressions over ``error``: pair count, bias and mean absolute error."""
    return [
        F.count("*").alias("pairs"),
        round_for_output(F.avg("error")).alias("bias"),
        F.avg(F.abs("error")).alias("mae"),
    ]


def root_mean_square(value: Column) -> Column:
    """Return an aggregate expression for the root mean square of ``value``."""
    return F.sqrt(F.avg(value * value))
