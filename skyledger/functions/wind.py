"""Compass points, bearings and wind units."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.parsing import plain_decimal

COMPASS_POINTS = "N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW".split()
DEGREES_PER_POINT = 360 / len(COMPASS_POINTS)
CALM = "CALM"
KMH_PER_MS = 3.6


def _normalise_direction(direction: Column) -> Column:
    return F.upper(F.trim(direction))


def parse_compass_point(direction: Column) -> Column:
    """Parse a compass point, ignoring case and surrounding spaces; return null for anything else."""
    return F.when(
        _normalise_direction(direction).isin(COMPASS_POINTS),
        _normalise_direction(direction),
    )


def parse_bearing(direction: Column) -> Column:
    """Parse a compass point or a number in 0..360 as degrees from north."""
    point_to_degrees = F.create_map(
        *(
            F.lit(item)
            for index, name in enumerate(COMPASS_POINTS)
            for item in (name, index * DEGREES_PER_POINT)
        )
    )
    degrees = plain_decimal(F.trim(direction))
    return F.coalesce(
        point_to_degrees[_normalise_direction(direction)],
        F.when(degrees.between(0, 360), degrees),
    )


def sector(direction: Column) -> Column:
    """Map a direction string to ``CALM`` or the nearest compass point. Ties round clockwise."""
    nearest_index = F.floor(parse_bearing(direction) / DEGREES_PER_POINT + 0.5) % len(
        COMPASS_POINTS
    )
    return F.when(_normalise_direction(direction) == CALM, CALM).otherwise(
        F.get(F.lit(COMPASS_POINTS), nearest_index.cast("int"))
    )


def angle_between(bearing_a: Column, bearing_b: Column) -> Column:
    """Return the smaller angle between two bearings in 0..360."""
    difference = F.abs(bearing_a - bearing_b)
    return F.least(difference, 360 - difference)


def mean_bearing(degrees: Column) -> Column:
    """Aggregate bearings to their circular mean, so 350 and 10 give 0. Null if their unit vectors cancel out."""
    east = F.sum(F.sin(F.radians(degrees)))
    north = F.sum(F.cos(F.radians(degrees)))
    mean = F.round(F.pmod(F.degrees(F.atan2(east, north)), F.lit(360.0)), 3) % 360
    return F.when(F.hypot(east, north) >= 1e-6, mean)
