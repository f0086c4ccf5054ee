"""Physical range checks and basic statistics for weather measures."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

LIMITS = {
    "temperature": (-60.0, 60.0),
    "wind_speed": (0.0, math.inf),
    "wind_direction": (0.0, 360.0),
    "rain_probability": (0.0, 100.0),
    "rain_volume": (0.0, math.inf),
    "rainfall": (0.0, math.inf),
}
"""Inclusive limits keyed by column name suffix, so ``max_temperature`` uses the ``temperature`` limits."""


def is_within_limits(col_name: str) -> Column:
    """Check whether a measure column is within its limits. Null input gives null."""
    (limits,) = (
        limits for suffix, limits in LIMITS.items() if col_name.endswith(suffix)
    )
    return F.col(col_name).between(*limits)


def null_if_out_of_range(col_name: str) -> Column:
    """Replace sensor codes and other out-of-range values in a measure column with null."""
    return F.when(is_within_limits(col_name), F.col(col_name))


def round_for_comparison(difference: Column) -> Column:
    """Round a difference to six decimal places for threshold comparisons and tie detection."""
    return F.rint(difference * 1e6) / 1e6


def round_for_output(mean: Column) -> Column:
    """Round a mean to remove floating-point noise that depends on summation order."""
    return F.round(mean, 9)


def band(value: Column, width: int) -> Column:
    """Round the value down to a multiple of ``width``."""
    return F.floor(value / width) * width


def repeatable_sum(value: Column) -> Column:
    """Compute a sum that is independent of row order, for totals that are stored and may be recomputed.

    Uses decimal arithmetic, falling back to a floating-point sum if a value is too large for the decimal type.
    """
    decimal_sum = F.try_sum(value.try_cast("decimal(28, 15)")).cast("double")
    return F.coalesce(F.when(F.max(F.abs(value)) < 1e12, decimal_sum), F.sum(value))


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array, averaging the two middle elements if its length is even."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2
