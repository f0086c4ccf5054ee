"""Forecast change history across vintages, and point-in-time lookups."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, valid_at
from skyledger.functions.measures import round_for_comparison
from skyledger.operators.series import (
    get_daily_vintages,
    get_hourly_vintages,
    get_latest_hourly_forecasts,
    observation_series,
    drop_nulls,
)
from skyledger.providers import MODELS
from skyledger.schemas import Table, double_columns

_TARGET_KEY = ["city", "model", "valid_date"]
_VERSIONED_COLUMNS = [
    "min_temperature",
    "max_temperature",
    "rain_probability",
    "rain_volume",
]

FORECAST_VERSIONS = Table(
    "forecast_versions",
    {"city": "string", "model": "string", "valid_date": "date"}
    | {
        "stood_from": "timestamp_ntz",
        "stood_until": "timestamp_ntz",
        "vintages": "bigint",
    }
    | double_columns(*_VERSIONED_COLUMNS),
    day="valid_date",
    gather_days=True,
)


def _vintage_window() -> WindowSpec:
    """Return a window over the vintages of each city, model and day, in chronological order.

    A partition has at most one vintage per hour, so a few hundred rows at most, even for the busiest city.
    """
    return Window.partitionBy(*_TARGET_KEY).orderBy("forecast_taken")


def forecast_versions(daily_forecast: DataFrame) -> DataFrame:
    """Collapse consecutive identical daily forecast vintages into versions with effective periods (SCD Type 2)."""
    values = F.struct(*_VERSIONED_COLUMNS)
    window = _vintage_window()
    return (
        get_daily_vintages(daily_forecast)
        .withColumns(
            {
                "is_new": ~F.lag(values).over(window).eqNullSafe(values),
                "vintages_left": F.count("*").over(Window.partitionBy(*_TARGET_KEY))
                - F.row_number().over(window)
                + 1,
            }
        )
        .filter("is_new")
        .select(
            *_TARGET_KEY,
            F.col("forecast_taken").alias("stood_from"),
            F.lead("forecast_taken").over(window).alias("stood_until"),
            (
                F.col("vintages_left") - F.lead("vintages_left", default=0).over(window)
            ).alias("vintages"),
            *_VERSIONED_COLUMNS,
        )
    )


def _compute_max_temperature_deltas(daily_forecast: DataFrame) -> DataFrame:
    """Return each vintage with a non-null maximum temperature, with the previous value and the delta (``step``)."""
    return (
        drop_nulls(get_daily_vintages(daily_forecast), "max_temperature")
        .select(
            *_TARGET_KEY,
            "forecast_taken",
            "max_temperature",
            F.lag("forecast_taken").over(_vintage_window()).alias("previous_taken"),
            F.lag("max_temperature").over(_vintage_window()).alias("previous_max"),
        )
        .withColumn("step", F.col("max_temperature") - F.col("previous_max"))
    )


def summarise_forecast_revisions(daily_forecast: DataFrame) -> DataFrame:
    """Summarise how much each model revised a day's maximum temperature and how often it reversed direction."""
    direction = F.nullifzero(F.signum("step"))
    preceding_window = _vintage_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        _compute_max_temperature_deltas(daily_forecast)
        .withColumn(
            "is_reversal",
            direction != F.last(direction, ignorenulls=True).over(preceding_window),
        )
        .groupBy(*_TARGET_KEY)
        .agg(
            F.count("*").alias("vintages"),
            F.min_by("max_temperature", "forecast_taken").alias("first_max"),
            F.max_by("max_temperature", "forecast_taken").alias("last_max"),
            F.avg(F.abs("step")).alias("mean_step"),
            F.max(F.abs("step")).alias("largest_step"),
            F.count_if("is_reversal").alias("reversals"),
        )
        .filter(F.col("vintages") > 1)
    )


def change_alerts(
    daily_forecast: DataFrame, degrees: float = 3.0, days_ahead: int = 3
) -> DataFrame:
    """Return vintages that revised the maximum temperature of a day within ``days_ahead`` by at least ``degrees``."""
    is_within_horizon = F.datediff(
        "valid_date", F.col("forecast_taken").cast("date")
    ).between(0, days_ahead)
    return (
        _compute_max_temperature_deltas(daily_forecast)
        .filter(is_within_horizon & (round_for_comparison(F.abs("step")) >= degrees))
        .drop("step")
    )


def join_point_in_time_forecasts(
    observations: DataFrame,
    hourly_forecast: DataFrame,
    min_lead_time: timedelta = 6 * HOUR,
) -> DataFrame:
    """Join each observation to each model's latest forecast available at least ``min_lead_time`` earlier.

    Later vintages are excluded to avoid look-ahead bias in backtests. Forecast columns are null if there is no match.
    """
    is_available = F.col("forecast_taken") <= valid_at() - F.lit(min_lead_time)
    latest_forecasts = get_latest_hourly_forecasts(
        hourly_forecast.filter(F.col("model").isin(*MODELS) & is_available)
    )
    return (
        observation_series(observations)
        .select("city", "valid_at", F.col("temperature").alias("observed_temperature"))
        .withColumn("model", F.explode(F.lit(list(MODELS))))
        .join(latest_forecasts.hint("merge"), ["city", "valid_at", "model"], "left")
        .select(
            "city",
            F.col("valid_at").alias("observed_at"),
            "model",
            "observed_temperature",
            "forecast_taken",
            F.col("temperature").alias("forecast_temperature"),
            "rain_probability",
        )
    )


def check_daily_hourly_consistency(
    hourly_forecast: DataFrame, daily_forecast: DataFrame
) -> DataFrame:
    """Compare each daily forecast with the same vintage's aggregated hourly forecast, for fully covered days."""
    join_keys = [*_TARGET_KEY, "forecast_taken"]
    complete_days = (
        get_hourly_vintages(hourly_forecast, gather=join_keys)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("hours"),
            F.min("temperature").alias("hourly_min"),
            F.max("temperature").alias("hourly_max"),
            F.sum("rain_volume").alias("hourly_rain"),
        )
        .filter(F.col("hours") >= 24)
    )
    return complete_days.join(
        get_daily_vintages(daily_forecast).hint("merge"), join_keys
    ).select(
        "city",
        "model",
        "forecast_taken",
        "valid_date",
        F.col("min_temperature").alias("daily_min"),
        "hourly_min",
        F.col("max_temperature").alias("daily_max"),
        "hourly_max",
        F.col("rain_volume").alias("daily_rain"),
        "hourly_rain",
    )
