"""Deduplicate the stored tables into time series with one row per key.

The tables do not enforce unique keys: a city polled by several collectors has one copy per collector.
The most recently stored row (highest id) is kept, and rows with a null key column are dropped.
Deduplication starts map-side, or runs right after the shuffle when ``gather`` specifies partition columns
(see ``deduplicate_by_max``). A city's resulting row count is bounded by the time range covered rather
than by how often it was polled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import valid_at
from skyledger.operators.columns import with_column_no_pushdown
from skyledger.operators.ranking import deduplicate_by_max


def with_valid_at(df: DataFrame) -> DataFrame:
    """Replace ``valid_date`` and ``valid_time`` with ``valid_at``, dropping rows with a null city or timestamp."""
    timestamped = with_column_no_pushdown(
        drop_nulls(df, "city", "valid_date", "valid_time"), "valid_at", valid_at()
    )
    return drop_nulls(timestamped, "valid_at").drop("valid_date", "valid_time")


def drop_nulls(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows with a null in any of ``cols``, like ``dropna`` but with Parquet predicate pushdown."""
    return df.filter(" and ".join(f"{name} is not null" for name in cols))


def _deduplicate_by_timestamp(
    df: DataFrame, keys: Sequence[str], gather: Sequence[str]
) -> DataFrame:
    """Add ``valid_at`` and keep the highest id per key, deriving ``valid_date`` again if ``gather`` includes it."""
    df = with_valid_at(df)
    if "valid_date" in gather:
        df = df.withColumn("valid_date", F.col("valid_at").cast("date"))
        keys = [*keys, "valid_date"]
    return deduplicate_by_max(df, keys, "id", gather=gather)


def observation_series(
    observations: DataFrame, gather: Sequence[str] = ()
) -> DataFrame:
    """Return one observation per ``city`` and ``valid_at``."""
    return _deduplicate_by_timestamp(observations, ["city", "valid_at"], gather)


def get_hourly_vintages(
    hourly_forecast: DataFrame, gather: Sequence[str] = ()
) -> DataFrame:
    """Return one forecast per ``city``, ``valid_at``, ``model`` and ``forecast_taken``."""
    forecasts = drop_nulls(hourly_forecast, "model", "forecast_taken")
    return _deduplicate_by_timestamp(
        forecasts, ["city", "valid_at", "model", "forecast_taken"], gather
    )


def get_latest_hourly_forecasts(hourly_forecast: DataFrame) -> DataFrame:
    """Return the latest vintage per ``city``, ``valid_at`` and ``model``."""
    forecasts = with_valid_at(drop_nulls(hourly_forecast, "model", "forecast_taken"))
    return deduplicate_by_max(
        forecasts, ["city", "valid_at", "model"], "forecast_taken", "id"
    )


def get_daily_vintages(
    daily_forecast: DataFrame, gather: Sequence[str] = ()
) -> DataFrame:
    """Return one forecast per ``city``, ``model``, ``valid_date`` and ``forecast_taken``."""
    keys = ["city", "model", "valid_date", "forecast_taken"]
    return deduplicate_by_max(
        drop_nulls(daily_forecast, *keys), keys, "id", gather=gather
    )


def get_latest_daily_forecasts(daily_forecast: DataFrame) -> DataFrame:
    """Return the latest vintage per ``city``, ``model`` and ``valid_date``."""
    keys = ["city", "model", "valid_date"]
    return deduplicate_by_max(
        drop_nulls(daily_forecast, *keys, "forecast_taken"),
        keys,
        "forecast_taken",
        "id",
    )


def get_gauge_series(gauge_readings: DataFrame) -> DataFrame:
    """Return the latest reading per gauge and ``reading_time``, dropping it if null (withdrawn) or negative."""
    keys = ["provider", "station_id", "reading_time"]
    return (
        deduplicate_by_max(drop_nulls(gauge_readings, *keys), keys, "id")
        .filter("rainfall >= 0")
        .drop("id")
    )
