"""Detect gaps, temperature sensor faults and spatial outliers in observation series."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, MICROSECOND, slot
from skyledger.functions.measures import (
    is_within_limits,
    round_for_comparison,
    sorted_median,
)
from skyledger.ingest.locations import city_coordinates
from skyledger.operators.joins import broadcast_if_small
from skyledger.operators.nearest import find_nearest_neighbours
from skyledger.operators.sequences import with_lag_lead
from skyledger.operators.series import observation_series, drop_nulls
from skyledger.sources.scratch import materialise


def _get_temperature_series(observations: DataFrame) -> DataFrame:
    series = observation_series(observations).select(
        "id", "city", "valid_at", "temperature"
    )
    return drop_nulls(series, "temperature").withColumnRenamed(
        "valid_at", "observed_at"
    )


def find_observation_gaps(
    observations: DataFrame, min_gap: timedelta = 2 * HOUR
) -> DataFrame:
    """Find gaps of at least ``min_gap`` in each city's observations and count the hour boundaries inside them."""
    timestamps = observation_series(observations).select(
        "city", F.col("valid_at").alias("last_seen")
    )
    last_seen = F.col("last_seen")
    next_seen = F.col("after_1.last_seen")
    missing_hours = slot(next_seen - F.lit(MICROSECOND), HOUR) - slot(last_seen, HOUR)
    return (
        with_lag_lead(timestamps, ["city"], "last_seen", before=0)
        .filter(next_seen - last_seen >= F.lit(min_gap))
        .select(
            "city",
            "last_seen",
            next_seen.alias("next_seen"),
            missing_hours.alias("missing_hours"),
        )
    )


def detect_sensor_faults(
    observations: DataFrame, spike_degrees: float = 8.0, min_frozen_rows: int = 6
) -> DataFrame:
    """Return observations with a faulty temperature, classified in the ``fault`` column.

    * ``range``: outside the valid range. These rows are excluded from the other two checks.
    * ``spike``: more than ``spike_degrees`` above, or below, both adjacent rows, each at most two hours away.
    * ``frozen``: one of at least ``min_frozen_rows`` consecutive rows with the same temperature.
    """
    temperature = F.col("temperature")
    ts = F.col("observed_at")
    max_offset = min_frozen_rows - 1

    def count_repeats(side: str) -> Column:
        matches = [
            F.col(f"{side}_{step}.temperature").eqNullSafe(temperature)
            for step in range(1, max_offset + 1)
        ]
        return F.array_position(F.array(*matches, F.lit(False)), False) - 1

    deltas = [
        temperature - F.col(f"{side}_1.temperature") for side in ("before", "after")
    ]
    exceeds_threshold = (
        round_for_comparison(F.greatest(F.least(*deltas), -F.greatest(*deltas)))
        > spike_degrees
    )
    max_gap = F.lit(2 * HOUR)
    within_max_gap = (ts - F.col("before_1.observed_at") <= max_gap) & (
        F.col("after_1.observed_at") - ts <= max_gap
    )
    fault = (
        F.when(~F.col("possible"), "range")
        .when(within_max_gap & exceeds_threshold, "spike")
        .when(count_repeats("before") + count_repeats("after") >= max_offset, "frozen")
    )
    series = _get_temperature_series(observations).withColumn(
        "possible", is_within_limits("temperature")
    )
    return (
        with_lag_lead(
            series,
            ["city", "possible"],
            "observed_at",
            ["temperature"],
            before=max_offset,
            after=max_offset,
        )
        .select("id", "city", "observed_at", "temperature", fault.alias("fault"))
        .filter(F.col("fault").isNotNull())
    )


def detect_neighbour_outliers(
    observations: DataFrame,
    locations: DataFrame,
    k: int = 5,
    min_neighbours: int = 3,
    max_deviation: float = 8.0,
) -> DataFrame:
    """Find temperatures more than ``max_deviation`` degrees from the median of the ``k`` nearest cities.

    The median is computed per timestamp and requires readings from at least ``min_neighbours`` of those cities.
    Cities with the same neighbours share one median series, so co-located cities do not cause join fan-out.
    """
    temperatures = _get_temperature_series(observations)
    neighbourhood_id = F.unhex(F.sha1(F.to_json(F.sort_array("neighbours"))))
    cities = find_nearest_neighbours(city_coordinates(locations), "city", k)
    cities = materialise(cities.withColumn("neighbourhood", neighbourhood_id))
    members = cities.select(
        "neighbourhood", F.explode("neighbours").alias("city")
    ).distinct()
    medians = (
        temperatures.join(broadcast_if_small(members), "city")
        .groupBy("neighbourhood", "observed_at")
        .agg(F.sort_array(F.collect_list("temperature")).alias("values"))
        .withColumns(
            {
                "neighbours": F.size("values"),
                "neighbour_median": sorted_median(F.col("values")),
            }
        )
        .filter(F.col("neighbours") >= min_neighbours)
    )
    return (
        temperatures.join(broadcast_if_small(cities.drop("neighbours")), "city")
        .join(medians.hint("merge"), ["neighbourhood", "observed_at"])
        .filter(
            round_for_comparison(
                F.abs(F.col("temperature") - F.col("neighbour_median"))
            )
            > max_deviation
        )
        .select(
            "id", "city", "observed_at", "temperature", "neighbours", "neighbour_median"
        )
    )
