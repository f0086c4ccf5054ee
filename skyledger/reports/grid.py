"""Interpolate temperatures onto a regular latitude/longitude grid."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import EARTH_RADIUS_KM, distance_km
from skyledger.functions.measures import is_within_limits
from skyledger.ingest.locations import city_coordinates
from skyledger.operators.joins import join_lookup
from skyledger.operators.series import observation_series


def _find_nearby_nodes(
    cities: DataFrame, nodes_per_degree: int, radius_km: float
) -> DataFrame:
    """Return the grid nodes within ``radius_km`` of each city, with their distance in ``km``.

    Only nodes in the search circle's bounding box are generated. The box wraps at the antimeridian and
    spans every longitude if the circle covers a pole.
    """
    lat, lon = F.col("lat"), F.col("lon")
    radius_rad = radius_km / EARTH_RADIUS_KM
    max_lat_index = 90 * nodes_per_degree
    num_lon_nodes = 360 * nodes_per_degree
    lat_delta = math.degrees(radius_rad)
    lon_delta = F.when(
        F.abs(lat) + lat_delta < 90,
        F.degrees(F.asin(math.sin(radius_rad) / F.cos(F.radians(lat)))),
    ).otherwise(180)
    south = F.floor((lat - lat_delta) * nodes_per_degree)
    north = F.ceil((lat + lat_delta) * nodes_per_degree)
    west = F.floor((lon - lon_delta) * nodes_per_degree)
    east = F.ceil((lon + lon_delta) * nodes_per_degree)
    return (
        cities.withColumn("row", F.explode(F.sequence(south, north)))
        .filter(F.abs("row") <= max_lat_index)
        .withColumn(
            "column",
            F.explode(F.sequence(west, F.least(east, west + num_lon_nodes - 1))),
        )
        .select(
            "city",
            F.col("row").cast("int").alias("lat_index"),
            (
                F.pmod(F.col("column") + num_lon_nodes // 2, num_lon_nodes)
                - num_lon_nodes // 2
            )
            .cast("int")
            .alias("lon_index"),
            distance_km(
                lat,
                lon,
                F.col("row") / nodes_per_degree,
                F.col("column") / nodes_per_degree,
            ).alias("km"),
        )
        .filter(F.col("km") <= radius_km)
    )


def interpolate_temperature_grid(
    observations: DataFrame,
    locations: DataFrame,
    nodes_per_degree: int = 4,
    radius_km: float = 30.0,
) -> DataFrame:
    """Interpolate daily mean temperatures onto grid nodes using inverse squared distance weighting.

    Each node uses the cities within ``radius_km``. Its coordinates are its indices divided by
    ``nodes_per_degree``. Distances are clamped to a minimum of 1 km.
    """
    daily_means = (
        observation_series(observations)
        .filter(is_within_limits("temperature"))
        .groupBy("city", F.col("valid_at").cast("date").alias("valid_date"))
        .agg(F.avg("temperature").alias("mean"))
    )
    weight = F.greatest("km", F.lit(1.0)) ** -2
    nodes = _find_nearby_nodes(city_coordinates(locations), nodes_per_degree, radius_km)
    return (
        join_lookup(daily_means, nodes, ["city"])
        .groupBy("valid_date", "lat_index", "lon_index")
        .agg(
            F.count("*").alias("cities"),
            (F.sum(weight * F.col("mean")) / F.sum(weight)).alias("temperature"),
        )
    )
