"""Daily outlook, consensus and warnings from the models' latest forecasts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, MICROSECOND
from skyledger.functions.measures import null_if_out_of_range, round_for_output
from skyledger.functions.wind import mean_bearing
from skyledger.operators.sequences import merge_periods
from skyledger.operators.series import (
    get_latest_daily_forecasts,
    get_latest_hourly_forecasts,
)
from skyledger.providers import ACCUWEATHER, ECMWF, GFS, MET_OFFICE

_MODEL_PREFIXES = {ACCUWEATHER: "accu", ECMWF: "ecmwf", GFS: "gfs", MET_OFFICE: "met"}
_OUTLOOK_MEASURES = {
    "min": "min_temperature",
    "max": "max_temperature",
    "rain": "rain_probability",
}

FROST_DEGREES = 0.0
HEAVY_RAIN_MM = 4.0
GALE_MS = 17.0
GALE_KMH = 61.2


def build_daily_outlook(daily_forecast: DataFrame, today: date) -> DataFrame:
    """Return each model's latest min/max temperature and rain probability per city and day from ``today`` on."""
    upcoming = daily_forecast.filter(
        (F.col("valid_date") >= today) & F.col("model").isin(*_MODEL_PREFIXES)
    )
    pivot_columns = (
        F.max(F.when(F.col("model") == model, F.col(measure))).alias(
            f"{prefix}_{suffix}"
        )
        for model, prefix in _MODEL_PREFIXES.items()
        for suffix, measure in _OUTLOOK_MEASURES.items()
    )
    newest_taken = F.max("forecast_taken").alias("newest_taken")
    return (
        get_latest_daily_forecasts(upcoming)
        .groupBy("city", "valid_date")
        .agg(newest_taken, *pivot_columns)
    )


def compute_model_consensus(hourly_forecast: DataFrame) -> DataFrame:
    """Compute the mean and temperature spread of the models' latest forecasts per city and hour."""
    return (
        get_latest_hourly_forecasts(hourly_forecast)
        .groupBy("city", "valid_at")
        .agg(
            F.count("*").alias("models"),
            round_for_output(F.avg("temperature")).alias("mean_temperature"),
            (F.max("temperature") - F.min("temperature")).alias("temperature_spread"),
            F.avg(null_if_out_of_range("rain_probability")).alias("rain_probability"),
            mean_bearing(F.col("wind_direction")).alias("wind_direction"),
        )
    )


def build_forecast_warnings(hourly_forecast: DataFrame) -> DataFrame:
    """Find contiguous periods of ``frost``, ``heavy_rain`` and ``gale`` in each model's latest forecasts.

    ``peak`` is the most severe value in the period, in the model's native unit.
    """
    # Negate temperatures so that a higher value is more severe for every hazard.
    hazards = {
        "frost": (-F.col("temperature"), F.lit(-FROST_DEGREES)),
        "heavy_rain": (F.col("rain_volume"), F.lit(HEAVY_RAIN_MM)),
        "gale": (
            F.col("wind_speed"),
            F.when(F.col("model") == MET_OFFICE, GALE_MS).otherwise(GALE_KMH),
        ),
    }
    threshold_checks = (
        F.struct(
            F.lit(name).alias("hazard"),
            severity.alias("severity"),
            (severity >= threshold).alias("shown"),
        )
        for name, (severity, threshold) in hazards.items()
    )
    exceedances = (
        get_latest_hourly_forecasts(hourly_forecast)
        .select("city", "model", "valid_at", F.inline(F.array(*threshold_checks)))
        .filter("shown")
        .withColumns(
            {
                "first_at": F.col("valid_at"),
                "last_at": F.col("valid_at"),
                "moments": F.lit(1),
            }
        )
    )
    aggregates = F.sum("moments").alias("moments"), F.max("severity").alias("severity")
    return merge_periods(
        exceedances, ["city", "model", "hazard"], HOUR + MICROSECOND, *aggregates
    ).select(
        "city",
        "model",
        "hazard",
        F.col("first_at").alias("starts_at"),
        F.col("last_at").alias("ends_at"),
        "moments",
        F.when(F.col("hazard") == "frost", -F.col("severity"))
        .otherwise(F.col("severity"))
        .alias("peak"),
    )
