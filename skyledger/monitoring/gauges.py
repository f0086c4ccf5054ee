"""Rain gauge quality checks: reading order and consistency with peer gauges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import MINUTE, count_whole_units
from skyledger.functions.measures import round_for_comparison
from skyledger.ingest.attempts import is_successful_attempt
from skyledger.ingest.gauges import GAUGE_KEY, is_gauge_request, with_reading_times
from skyledger.ingest.locations import route_stations
from skyledger.maintenance.gauge_archive import get_latest_readings
from skyledger.operators.joins import broadcast_if_small
from skyledger.providers import RECENT_READINGS


def audit_gauge_order(responses: DataFrame) -> DataFrame:
    """Count, per gauge, the response bodies that are unsorted and those whose last readings are not the latest.

    Stored rainfall is taken from the end of each list, so a lag means that it was stale. Only bodies
    whose timestamps all parse are counted.
    """
    times = F.col("reading_times")
    latest_used_time = F.array_max(F.slice(F.reverse(times), 1, RECENT_READINGS))
    return (
        with_reading_times(
            responses.filter(is_gauge_request() & is_successful_attempt())
        )
        .filter(
            (F.array_size(times) > 0) & F.forall(times, lambda time: time.isNotNull())
        )
        .select(
            "run_ts",
            "city",
            *GAUGE_KEY,
            (times != F.sort_array(times)).alias("unordered"),
            count_whole_units(MINUTE, F.array_max(times) - latest_used_time).alias(
                "lag"
            ),
        )
        .distinct()
        .groupBy(*GAUGE_KEY)
        .agg(
            F.count("*").alias("bodies"),
            F.count_if("unordered").alias("unordered_bodies"),
            F.count_if(F.col("lag") > 0).alias("stale_bodies"),
            F.max("lag").alias("max_lag_minutes"),
        )
    )


def _with_peer_median(readings: DataFrame) -> DataFrame:
    """Add the leave-one-out median per city and reading time, keeping only readings with at least two peers.

    Excluding one value shifts the median by at most one rank. A single sort and the values around
    the middle are therefore enough for every gauge, which avoids a self-join.
    """
    window = Window.partitionBy("city", "reading_time")
    rank, num_peers = F.col("place"), F.col("peers")

    def value_at(target_rank: Column) -> Column:
        return F.max(F.when(rank == target_rank, F.col("rainfall"))).over(window)

    def peer_value_at(target_rank: Column) -> Column:
        return F.when(target_rank < rank, value_at(target_rank)).otherwise(
            value_at(target_rank + 1)
        )

    return (
        readings.withColumn("place", F.row_number().over(window.orderBy("rainfall")))
        .withColumn("peers", F.count("*").over(window) - 1)
        .filter(num_peers >= 2)
        .withColumn(
            "peer_median",
            (
                peer_value_at(F.ceil(num_peers / 2))
                + peer_value_at(F.floor(num_peers / 2) + 1)
            )
            / 2,
        )
    )


def compare_gauges_to_peers(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Compare each gauge with the median of the other gauges in its city, over their shared reading times.

    A gauge is ``suspect`` (blocked or over-reading) if one total exceeds three times the other by more than 1 mm.
    """
    gauges = route_stations(
        locations.withColumn("rainfall_stations", F.array_distinct("rainfall_stations"))
    )
    readings = get_latest_readings(responses).join(
        broadcast_if_small(gauges), list(GAUGE_KEY)
    )
    total = F.col("station_total")
    peer_total = F.col("peer_total")
    return (
        _with_peer_median(readings)
        .groupBy("city", "station_id")
        .agg(
            F.count("*").alias("compared"),
            F.sum("rainfall").alias("station_total"),
            F.sum("peer_median").alias("peer_total"),
        )
        .withColumn(
            "suspect",
            round_for_comparison(
                F.greatest(total - 3 * peer_total, peer_total - 3 * total)
            )
            > 1,
        )
    )
