"""Wind forecast verification metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import null_if_out_of_range
from skyledger.functions.wind import KMH_PER_MS, angle_between, parse_bearing
from skyledger.providers import MET_OFFICE
from skyledger.verification.pairs import forecast_pairs


def compute_wind_error_by_lead(
    hourly_forecast: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compute the mean absolute error of wind speed (m/s) and direction (degrees) per model and lead hour.

    MetOffice forecasts are in m/s and the other models in km/h. Speed and direction are scored independently,
    so a pair with an invalid direction still counts towards the speed error.
    """
    pairs = forecast_pairs(
        hourly_forecast,
        observations.withColumn(
            "wind_direction", parse_bearing(F.col("wind_direction"))
        ),
    )
    forecast_speed_ms = null_if_out_of_range("forecast_wind_speed") / F.when(
        F.col("model") == MET_OFFICE, 1
    ).otherwise(KMH_PER_MS)
    speed_error = F.abs(forecast_speed_ms - null_if_out_of_range("observed_wind_speed"))
    direction_error = angle_between(
        null_if_out_of_range("forecast_wind_direction"),
        F.col("observed_wind_direction"),
    )
    return pairs.groupBy("model", "lead_hours").agg(
        F.count(speed_error).alias("speed_pairs"),
        F.avg(speed_error).alias("speed_mae"),
        F.count(direction_error).alias("direction_pairs"),
        F.avg(direction_error).alias("direction_mae"),
    )
