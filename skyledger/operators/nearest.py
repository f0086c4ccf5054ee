"""Exact geospatial k-nearest-neighbour search that handles uneven point density.

Points are indexed in a hierarchical grid of cubes, sized from the whole Earth down to a few metres. A point's
search radius is the distance to the far corner of its smallest enclosing cube that contains enough points, and
only cubes of that size within the radius are searched. Because the next smaller cube was too sparse, few points
search from any one cube, so the number of distance computations grows linearly with the number of points.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import EARTH_RADIUS_KM, distance_km, unit_vector
from skyledger.operators.joins import join_lookup
from skyledger.operators.ranking import top_n_per_key
from skyledger.sources.scratch import materialise

_FINEST_LEVEL = 22
_COORDINATE_COLUMNS = ["lat", "lon"]
_AXES = ["x", "y", "z"]
_CUBE_KEY = ["level", "cube_x", "cube_y", "cube_z"]
# Distances are rounded to metres, so a point just outside the search radius may still win the tie-break on its key.
_DISTANCE_TOLERANCE = 0.002 / EARTH_RADIUS_KM


def _cube_side_length() -> Column:
    return 4 / F.pow(2, "level")


def _cube_index(position: Column) -> Column:
    return F.floor((position + 1) / _cube_side_length())


def _offsets_from_cube_centre() -> list[Column]:
    return [
        F.abs((F.col(f"cube_{axis}") + 0.5) * _cube_side_length() - 1 - F.col(axis))
        for axis in _AXES
    ]


def _with_cube_indices(points: DataFrame) -> DataFrame:
    return points.withColumns(
        {f"cube_{axis}": _cube_index(F.col(axis)) for axis in _AXES}
    )


def _find_search_cubes(
    candidates: DataFrame, indexed: DataFrame, key: str, num_candidates: int
) -> DataFrame:
    """Return the cubes guaranteed to contain each location's ``num_candidates`` nearest candidates."""
    sparse_cube_points = (
        top_n_per_key(indexed, _CUBE_KEY, [key], num_candidates)
        .withColumn("held", F.count("*").over(Window.partitionBy(*_CUBE_KEY)))
        .filter(F.col("held") < num_candidates)
        .select(
            *_COORDINATE_COLUMNS,
            *_AXES,
            F.greatest(F.col("level") - 1, F.lit(0)).alias("level"),
        )
    )
    search_levels = (
        sparse_cube_points.union(
            candidates.select(*_COORDINATE_COLUMNS, *_AXES, F.lit(_FINEST_LEVEL))
        )
        .groupBy(*_COORDINATE_COLUMNS, *_AXES)
        .agg(F.min("level").alias("level"))
    )
    max_dist = reduce(
        F.hypot,
        (offset + _cube_side_length() / 2 for offset in _offsets_from_cube_centre()),
    )
    min_dist = reduce(
        F.hypot,
        (
            F.greatest(offset - _cube_side_length() / 2, F.lit(0.0))
            for offset in _offsets_from_cube_centre()
        ),
    )
    radius = F.col("reach")
    cubes = _with_cube_indices(search_levels).withColumn(
        "reach", max_dist + _DISTANCE_TOLERANCE
    )
    for axis in _AXES:
        index_range = F.sequence(
            _cube_index(F.col(axis) - radius), _cube_index(F.col(axis) + radius)
        )
        cubes = cubes.withColumn(f"cube_{axis}", F.explode(index_range))
    return cubes.filter(min_dist <= radius).select(*_COORDINATE_COLUMNS, *_CUBE_KEY)


def find_nearest_neighbours(points: DataFrame, key: str, k: int) -> DataFrame:
    """Return each point's key and its ``k`` nearest ``neighbours``, ordered by distance.

    ``points`` must have ``lat``, ``lon`` and a unique ``key``. Distance is great-circle, rounded to metres, with
    ties broken by the lower key. Points with identical coordinates share one search, and only the first ``k + 1``
    of them by key are candidate neighbours.
    """
    num_candidates = k + 1
    candidates = top_n_per_key(
        points, _COORDINATE_COLUMNS, [key], num_candidates
    ).select(key, *_COORDINATE_COLUMNS)
    candidates = materialise(
        candidates.withColumns(unit_vector(F.col("lat"), F.col("lon")))
    )
    indexed = _with_cube_indices(
        candidates.withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.lit(_FINEST_LEVEL)))
        )
    )
    # Both sides are many times larger than Spark estimates, so force a sort-merge join to prevent a broadcast.
    join_candidates = indexed.select(
        *_CUBE_KEY, F.struct(key, *_COORDINATE_COLUMNS).alias("other")
    ).hint("merge")
    distance_m = F.round(
        1000
        * distance_km(
            F.col("lat"), F.col("lon"), F.col("other.lat"), F.col("other.lon")
        )
    )
    distances = (
        _find_search_cubes(candidates, indexed, key, num_candidates)
        .join(join_candidates, _CUBE_KEY)
        .select(
            *_COORDINATE_COLUMNS,
            distance_m.alias("metres"),
            F.col("other")[key].alias(key),
        )
    )
    closest = (
        top_n_per_key(distances, _COORDINATE_COLUMNS, ["metres", key], num_candidates)
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(F.sort_array(F.collect_list(F.struct("rank", key)))[key].alias("closest"))
    )
    neighbours = F.slice(F.array_remove("closest", F.col(key)), 1, k)
    return join_lookup(points, closest, _COORDINATE_COLUMNS).select(
        key, neighbours.alias("neighbours")
    )
