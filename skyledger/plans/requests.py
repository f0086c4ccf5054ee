"""Plan the API requests for a collection run. Plans contain credential header names, never their values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.ingest.locations import route_stations
from skyledger.operators.joins import broadcast_if_small
from skyledger.providers import (
    ACCUWEATHER,
    DAILY,
    DEFRA,
    ECMWF,
    FORECAST_FEEDS,
    GFS,
    HOURLY,
    MET_OFFICE,
    NRW,
    OBSERVATION,
    RAINFALL,
    SEPA,
)

# Paths, headers and query parameters that the providers' public APIs expect.
_ACCUWEATHER_PATHS = {HOURLY: "hourly/12hour/", DAILY: "daily/5day/"}
_GAUGE_PATHS = {
    DEFRA: "%s/readings",
    NRW: "?location=%s&parameter=10100",
    SEPA: "%s?all=true",
}
_HEADERS = {MET_OFFICE: ["accept: application/json"], NRW: ["Cache-Control: no-cache"]}
_CREDENTIAL_PREFIXES = {ACCUWEATHER: "Bearer "}
_MODEL_PARAMS = {
    ACCUWEATHER: ["details=true", "metric=true"],
    ECMWF: ["models=ecmwf_ifs"],
    GFS: ["models=gfs_seamless"],
    MET_OFFICE: ["excludeParameterMetadata=true", "includeLocationName=true"],
}
_OPEN_METEO_PARAMS = {
    HOURLY: [
        "forecast_days=2",
        "hourly=temperature_2m,precipitation_probability,rain,wind_speed_10m,wind_direction_10m",
    ],
    DAILY: [
        "forecast_days=14",
        "daily=temperature_2m_max,temperature_2m_min,precipitation_probability_max,rain_sum,"
        "wind_speed_10m_max,wind_direction_10m_dominant",
    ],
}


def _map_values(column: str, mapping: dict[str, str | list[str]]) -> Column:
    return F.coalesce(
        *(F.when(F.col(column) == key, F.lit(value)) for key, value in mapping.items())
    )


def static_headers() -> Column:
    """Return the non-credential request ``headers`` for each row's provider."""
    return F.coalesce(_map_values("provider", _HEADERS), F.array()).alias("headers")


def credential_prefix() -> Column:
    """Return the API key prefix used in the credential header of each row's provider."""
    return F.coalesce(_map_values("provider", _CREDENTIAL_PREFIXES), F.lit("")).alias(
        "credential_prefix"
    )


def plan_forecast_requests(
    locations: DataFrame,
    endpoints: DataFrame,
    timesteps: Sequence[str] = FORECAST_FEEDS,
) -> DataFrame:
    """Build the request ``url`` and sorted ``name=value`` ``params`` for each city and forecast endpoint.

    Settings are passed through unchanged. A null coordinate is omitted; a null location key results in
    a null AccuWeather URL.
    """
    if isinstance(timesteps, str):
        timesteps = [timesteps]
    if not timesteps or set(timesteps) - set(FORECAST_FEEDS):
        raise ValueError(f"Timesteps must be among {FORECAST_FEEDS}, not {timesteps}.")
    provider = F.col("provider")
    path = (
        F.when(provider == MET_OFFICE, F.col("feed"))
        .when(
            provider == ACCUWEATHER,
            F.concat(_map_values("feed", _ACCUWEATHER_PATHS), "locationkey"),
        )
        .otherwise("")
    )
    coordinates = F.array(
        *(F.concat(F.lit(f"{name}="), name) for name in ("latitude", "longitude"))
    )
    param_groups = F.array(
        _map_values("provider", _MODEL_PARAMS),
        F.when(provider != ACCUWEATHER, coordinates),
        F.when(provider.isin(ECMWF, GFS), _map_values("feed", _OPEN_METEO_PARAMS)),
    )
    params = F.sort_array(F.array_compact(F.flatten(F.array_compact(param_groups))))
    return (
        locations.withColumn("feed", F.explode(F.lit(sorted(set(timesteps)))))
        .join(broadcast_if_small(endpoints), "feed")
        .withColumns({"url": F.concat("base_url", path), "params": params})
        .select("city", "feed", "provider", "url", "params", "credential_header")
    )


def plan_observation_requests(locations: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Build each city's observation request (``entry_no`` 0) and one request per entry in its gauge list."""
    observation_requests = locations.select(
        "city",
        F.lit(0).alias("entry_no"),
        F.lit(OBSERVATION).alias("feed"),
        F.lit(MET_OFFICE).alias("provider"),
        F.col("geohash").alias("path"),
    )
    gauge_requests = route_stations(locations).withColumns(
        {
            "feed": F.lit(RAINFALL),
            "path": F.printf(_map_values("provider", _GAUGE_PATHS), "station_id"),
        }
    )
    return (
        observation_requests.unionByName(gauge_requests, allowMissingColumns=True)
        .join(broadcast_if_small(endpoints), ["feed", "provider"], "left")
        .withColumn("url", F.concat("base_url", "path"))
        .select(
            "city",
            "entry_no",
            "feed",
            "provider",
            "station_id",
            "url",
            "credential_header",
        )
    )
