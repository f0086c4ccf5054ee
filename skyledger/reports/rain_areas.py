"""Label spatiotemporal rain systems and track rain areas from hour to hour.

Observations are bucketed into half-degree, one-hour cells. Each cell has an integer ID that sorts by
hour, then latitude, then longitude, with neighbours at fixed offsets. Adjacent cells can therefore be
found with an equi-join, and the lowest ID in a connected component is its first cell.
"""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, slot, slot_start
from skyledger.functions.geo import distance_km, heading
from skyledger.ingest.locations import city_coordinates
from skyledger.operators.components import with_component_id
from skyledger.operators.joins import broadcast_if_small, join_lookup
from skyledger.operators.series import observation_series
from skyledger.sources.scratch import materialise

CELLS_PER_DEGREE = 2

# Each axis has more indices than the globe needs, so an offset past the grid's edge cannot collide with another cell.
_AXIS_BITS = 10
_AXIS_SIZE = 1 << _AXIS_BITS
_NEIGHBOUR_OFFSETS = [
    lat * _AXIS_SIZE + lon for lat, lon in product((-1, 0, 1), repeat=2)
]
_SAME_HOUR_OFFSETS = [offset for offset in _NEIGHBOUR_OFFSETS if offset < 0]
_PREVIOUS_HOUR_OFFSETS = [
    offset - _AXIS_SIZE * _AXIS_SIZE for offset in _NEIGHBOUR_OFFSETS
]


def _hour_number(cell: str) -> Column:
    return F.shiftright(cell, 2 * _AXIS_BITS)


def _hour_start(cell: str) -> Column:
    return slot_start(_hour_number(cell), HOUR)


def _lat_index(cell: str) -> Column:
    return (F.pmod(F.shiftright(cell, _AXIS_BITS), _AXIS_SIZE) - _AXIS_SIZE // 2).cast(
        "int"
    )


def _lon_index(cell: str) -> Column:
    return (F.pmod(cell, _AXIS_SIZE) - _AXIS_SIZE // 2).cast("int")


def _find_wet_cells(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the ID of each ``cell`` in which a majority of the observations with gauge data report rain."""
    lat, lon = (
        F.floor(F.col(name) * CELLS_PER_DEGREE) + _AXIS_SIZE // 2
        for name in ("lat", "lon")
    )
    city_cells = city_coordinates(locations).select(
        "city", (lat * _AXIS_SIZE + lon).alias("place")
    )
    return materialise(
        observation_series(observations)
        .join(city_cells, "city")
        .groupBy(
            (
                slot(F.col("valid_at"), HOUR) * _AXIS_SIZE * _AXIS_SIZE + F.col("place")
            ).alias("cell")
        )
        .agg(
            (2 * F.count_if(F.col("max_rainfall") > 0) > F.count("max_rainfall")).alias(
                "is_wet"
            )
        )
        .filter("is_wet")
        .select("cell")
    )


def _find_adjacent_pairs(
    cells: DataFrame, offsets: Iterable[int], label_col: str = "cell"
) -> DataFrame:
    """Return the ``later`` and ``earlier`` labels of each pair of wet cells separated by one of ``offsets``."""
    candidates = cells.select(
        F.col(label_col).alias("later"),
        "cell",
        F.explode(F.lit(list(offsets))).alias("step"),
    )
    return (
        candidates.select("later", (F.col("cell") + F.col("step")).alias("cell"))
        .join(
            broadcast_if_small(cells.select("cell", F.col(label_col).alias("earlier"))),
            "cell",
        )
        .select("later", "earlier")
    )


def label_rain_systems(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Label each wet cell with its system: a connected component of wet cells adjacent in space or time.

    A system is identified by its first cell.
    """
    cells = _find_wet_cells(observations, locations)
    cells = with_component_id(
        cells,
        "cell",
        _find_adjacent_pairs(cells, _SAME_HOUR_OFFSETS + _PREVIOUS_HOUR_OFFSETS),
        "system",
    )
    sizes = cells.groupBy("system").agg(F.count("*").alias("system_cells"))
    return join_lookup(cells, sizes, ["system"]).select(
        _hour_start("cell").alias("hour_start"),
        _lat_index("cell").alias("lat_index"),
        _lon_index("cell").alias("lon_index"),
        _hour_start("system").alias("system_start"),
        _lat_index("system").alias("system_lat"),
        _lon_index("system").alias("system_lon"),
        "system_cells",
    )


def _find_primary_neighbour(
    edges: DataFrame,
    area_col: str,
    neighbour_col: str,
    count_alias: str,
    primary_alias: str,
) -> DataFrame:
    """Count each area's neighbours in one time direction and select the one with the most adjacent cell pairs."""
    primary = F.min_by(neighbour_col, F.struct(-F.col("contact"), neighbour_col))
    return edges.groupBy(F.col(area_col).alias("area_id")).agg(
        F.count("*").alias(count_alias), primary.alias(primary_alias)
    )


def _build_rain_areas(wet_cells: DataFrame) -> DataFrame:
    """Group each hour's connected cells into areas, with their size, centroid and neighbours in adjacent hours."""
    cells = materialise(
        with_component_id(
            wet_cells,
            "cell",
            _find_adjacent_pairs(wet_cells, _SAME_HOUR_OFFSETS),
            "area_id",
        )
    )
    edges = (
        _find_adjacent_pairs(cells, _PREVIOUS_HOUR_OFFSETS, "area_id")
        .groupBy("later", "earlier")
        .agg(F.count("*").alias("contact"))
    )
    return (
        cells.groupBy("area_id")
        .agg(
            F.count("*").alias("cells"),
            ((F.avg(_lat_index("cell")) + 0.5) / CELLS_PER_DEGREE).alias("latitude"),
            ((F.avg(_lon_index("cell")) + 0.5) / CELLS_PER_DEGREE).alias("longitude"),
        )
        .join(
            _find_primary_neighbour(edges, "later", "earlier", "parents", "from_area"),
            "area_id",
            "left",
        )
        .join(
            _find_primary_neighbour(edges, "earlier", "later", "children", "to_area"),
            "area_id",
            "left",
        )
        .fillna(0, ["parents", "children"])
    )


def _assign_tracks(areas: DataFrame) -> DataFrame:
    """Add each area's ``track_id``, the track's ``previous`` centroid and whether it continues (``goes_on``)."""
    predecessors = areas.select("to_area", "area_id", F.struct("latitude", "longitude"))
    successors = areas.select("from_area", "area_id", F.lit(True))
    linked_areas = areas.join(
        predecessors.toDF("area_id", "from_area", "previous"),
        ["area_id", "from_area"],
        "left",
    )
    edges = linked_areas.filter(F.col("previous").isNotNull()).select(
        "area_id", "from_area"
    )
    linked_areas = linked_areas.join(
        successors.toDF("area_id", "to_area", "goes_on"), ["area_id", "to_area"], "left"
    )
    return with_component_id(linked_areas, "area_id", edges, "track_id")


def track_rain_areas(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per rain area: a connected component of wet cells within one hour.

    ``parents`` and ``children`` count the adjacent areas in the previous and next hour; ``from_area`` and
    ``to_area`` are those with the most adjacent cell pairs. Two areas that are each other's best match
    share a track, which is identified by its first area. At a split, the primary child continues the
    track and the others start new ones. At a merge, all tracks except the primary parent's end.

    ``origin`` is ``formed``, ``continued``, ``merged`` or ``split_off``; ``fate`` is ``ends``, ``continues``,
    ``splits`` or ``absorbed``. ``speed_kmh`` and ``heading`` (direction of travel, in degrees) describe the
    centroid's movement along its track in the past hour. At a merge or split they also reflect the change of shape.
    """
    areas = materialise(_build_rain_areas(_find_wet_cells(observations, locations)))
    segment_coords = [
        F.col(name)
        for name in ("previous.latitude", "previous.longitude", "latitude", "longitude")
    ]
    origin = (
        F.when(F.col("parents") == 0, "formed")
        .when(F.col("previous").isNull(), "split_off")
        .when(F.col("parents") > 1, "merged")
        .otherwise("continued")
    )
    fate = (
        F.when(F.col("children") == 0, "ends")
        .when(F.col("goes_on").isNull(), "absorbed")
        .when(F.col("children") > 1, "splits")
        .otherwise("continues")
    )
    return _assign_tracks(areas).select(
        "track_id",
        "area_id",
        _hour_start("area_id").alias("hour_start"),
        (_hour_number("area_id") - _hour_number("track_id")).alias("age_hours"),
        *(
            "cells",
            "latitude",
            "longitude",
            "parents",
            "from_area",
            "children",
            "to_area",
        ),
        origin.alias("origin"),
        fate.alias("fate"),
        distance_km(*segment_coords).alias("speed_kmh"),
        F.when(distance_km(*segment_coords) > 0, heading(*segment_coords)).alias(
            "heading"
        ),
    )
