"""Group the cities that should share a collector, so that no gauge is fetched twice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.ingest.gauges import GAUGE_KEY
from skyledger.ingest.locations import route_stations
from skyledger.operators.components import with_component_id
from skyledger.operators.joins import broadcast_if_small, join_lookup
from skyledger.sources.scratch import materialise


def group_cities_by_shared_gauges(locations: DataFrame) -> DataFrame:
    """Assign each city to a group: a connected component of cities linked by shared gauges.

    Each group is identified by its alphabetically first city and includes city and distinct gauge counts.
    Each gauge is owned by its first city, and other cities link only to that owner, which avoids a
    quadratic number of edges for widely shared gauges.
    """
    city_gauges = route_stations(locations)
    owners = materialise(
        city_gauges.groupBy(*GAUGE_KEY).agg(F.min("city").alias("owner"))
    )
    edges = city_gauges.join(broadcast_if_small(owners), list(GAUGE_KEY)).select(
        "city", "owner"
    )
    cities = with_component_id(locations.select("city"), "city", edges, "group_city")
    gauge_counts = owners.groupBy(F.col("owner").alias("city")).agg(
        F.count("*").alias("gauges")
    )
    groups = (
        cities.join(gauge_counts, "city", "left")
        .groupBy("group_city")
        .agg(
            F.count("*").alias("group_cities"),
            F.sum(F.zeroifnull("gauges")).alias("group_gauges"),
        )
    )
    return join_lookup(cities, groups, ["group_city"]).select(
        "city", "group_city", "group_cities", "group_gauges"
    )
