"""Validate location settings before any requests are sent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.parsing import plain_decimal
from skyledger.providers import NETWORK_BY_COUNTRY


def validate_location_settings(locations: DataFrame) -> DataFrame:
    """Return one row per city and ``problem``, with the invalid ``setting`` as a string.

    * ``bad_latitude``, ``bad_longitude``: three of the four models cannot locate the city.
    * ``no_locationkey``, ``no_geohash``: AccuWeather forecasts or observations, respectively, cannot be requested.
    * ``no_gauge_network``, ``no_gauges``: observations will have no rainfall data.
    * ``repeated_gauge``: a duplicate gauge is double-counted in the city's mean.
    """
    gauges = F.array_compact("rainfall_stations")
    gauges_csv = F.array_join(gauges, ",")
    checks = {
        "bad_latitude": (
            F.col("latitude"),
            F.abs(plain_decimal(F.col("latitude"))) <= 90,
        ),
        "bad_longitude": (
            F.col("longitude"),
            F.abs(plain_decimal(F.col("longitude"))) <= 180,
        ),
        "no_locationkey": (F.col("locationkey"), F.trim("locationkey") != ""),
        "no_geohash": (F.col("geohash"), F.trim("geohash") != ""),
        "no_gauge_network": (
            F.col("country"),
            F.col("country").isin(*NETWORK_BY_COUNTRY),
        ),
        "no_gauges": (F.lit(None), F.array_size(gauges) > 0),
        "repeated_gauge": (gauges_csv, gauges.eqNullSafe(F.array_distinct(gauges))),
    }
    results = (
        F.struct(
            F.lit(problem).alias("problem"),
            setting.alias("setting"),
            is_valid.alias("is_sound"),
        )
        for problem, (setting, is_valid) in checks.items()
    )
    checked = locations.select("city", F.inline(F.array(*results)))
    return checked.filter(~F.col("is_sound").eqNullSafe(True)).drop("is_sound")
