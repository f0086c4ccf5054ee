"""Arithmetic on ``timestamp_ntz`` columns.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values using the session time zone,
which shifts them around DST transitions. These helpers use interval arithmetic, so results do not depend on the
session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def valid_at() -> Column:
    """Combine a row's ``valid_date`` and ``valid_time`` (``HH:mm:ss``) into a timestamp."""
    hours, minutes, seconds = (
        F.substring("valid_time", start, 2).try_cast("int") for start in (1, 4, 7)
    )
    since_midnight = F.lit(SECOND) * (hours * 3600 + minutes * 60 + seconds)
    return F.col("valid_date").cast("timestamp_ntz") + since_midnight


def split_timestamp(timestamp: Column) -> list[Column]:
    """Split a timestamp into the ``valid_date`` and ``valid_time`` columns that the tables store."""
    return [
        timestamp.cast("date").alias("valid_date"),
        F.substring(timestamp.cast("string"), 12, 8).alias("valid_time"),
    ]


def count_whole_units(unit: timedelta, interval: Column) -> Column:
    """Return the number of units in an interval, rounded towards negative infinity."""
    microseconds = F.call_function("div", interval, F.lit(MICROSECOND))
    return F.floor(microseconds / (unit // MICROSECOND))


def slot(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket containing ``timestamp``, counted from the Unix epoch."""
    return count_whole_units(bucket_size, timestamp - timestamp_ntz_lit(_EPOCH))


def slot_start(bucket_index: Column, bucket_size: timedelta) -> Column:
    """Return the start timestamp of the time bucket with the given index."""
    return timestamp_ntz_lit(_EPOCH) + F.lit(bucket_size) * bucket_index


def floor_to(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the last bucket boundary at or before ``timestamp``."""
    return slot_start(slot(timestamp, bucket_size), bucket_size)


def ceil_to(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the first bucket boundary at or after ``timestamp``."""
    return floor_to(timestamp + F.lit(bucket_size - MICROSECOND), bucket_size)
