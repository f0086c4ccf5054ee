"""Lag/lead, streak detection and interval merging for per-key time series.

A window partitioned only by key would send all rows for a hot key to one task. These operators work
within time buckets first, then combine only the rows at each key's bucket boundaries.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import DAY, slot


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    value_cols: Sequence[str] = (),
    before: int = 1,
    after: int = 1,
) -> DataFrame:
    """Add per-key lag columns (``before_1``, ``before_2``, ...) and lead columns (``after_1``, ...).

    Each is a struct of ``ts_col`` and ``value_cols``, or null beyond either end of the series. ``ts_col`` must
    be unique within a key.
    """
    offsets = {f"before_{step}": -step for step in range(1, before + 1)}
    offsets |= {f"after_{step}": step for step in range(1, after + 1)}
    max_offset = max(before, after)
    window = Window.partitionBy(*keys, slot(F.col(ts_col), max_offset * DAY)).orderBy(
        ts_col
    )
    bucketed = df.withColumn("_self", F.struct(ts_col, *value_cols)).withColumns(
        {name: F.lead("_self", offset).over(window) for name, offset in offsets.items()}
        | {
            "_edge": F.lag(ts_col, max_offset).over(window).isNull()
            | F.lead(ts_col, max_offset).over(window).isNull()
        }
    )
    # Every row between a boundary row and its neighbour in another bucket is also a boundary row.
    boundary_window = Window.partitionBy(*keys).orderBy(ts_col)
    boundary_rows = bucketed.filter("_edge").withColumns(
        {
            name: F.coalesce(name, F.lead("_self", offset).over(boundary_window))
            for name, offset in offsets.items()
        }
    )
    return (
        bucketed.filter(~F.col("_edge"))
        .unionByName(boundary_rows)
        .drop("_self", "_edge")
    )


def find_streaks(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    state_col: str,
    bucket_size: timedelta,
) -> DataFrame:
    """Return one row per run of consecutive rows with the same key and ``state_col`` (gaps and islands).

    The output has the keys, the state, ``first_at``, ``last_at``, ``length`` and ``next_at``, the timestamp of
    the first row after the streak. ``ts_col`` must be unique within a key.
    """
    bucket_window = Window.partitionBy(*keys, "_block").orderBy(ts_col)
    segments = (
        df.withColumn("_block", slot(F.col(ts_col), bucket_size))
        .withColumns(
            {
                "_opens_block": F.lag(ts_col).over(bucket_window).isNull(),
                "_changed": ~F.lag(state_col)
                .over(bucket_window)
                .eqNullSafe(F.col(state_col)),
                "next_at": F.lead(ts_col).over(bucket_window),
            }
        )
        .withColumn("_piece", F.count_if("_changed").over(bucket_window))
        .groupBy(*keys, "_block", "_piece", state_col)
        .agg(
            F.min(ts_col).alias("first_at"),
            F.max(ts_col).alias("last_at"),
            F.count("*").alias("length"),
            F.max_by("next_at", ts_col).alias("next_at"),
            F.max("_opens_block").alias("_opens_block"),
        )
    )
    # Interior segments are complete and stay partitioned by bucket; boundary segments share a null subkey for merging.
    subkey = F.when(
        ~F.col("_opens_block") & F.col("next_at").isNotNull(), F.col("_block")
    )
    window = Window.partitionBy(*keys, "_lane").orderBy("first_at")
    same_streak = F.col("_opens_block") & F.lag(state_col).over(window).eqNullSafe(
        F.col(state_col)
    )
    return (
        segments.withColumn("_lane", subkey)
        .withColumns(
            {
                "_changed": ~same_streak,
                "next_at": F.coalesce("next_at", F.lead("first_at").over(window)),
            }
        )
        .withColumn("_streak", F.count_if("_changed").over(window))
        .groupBy(*keys, "_lane", "_streak", state_col)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("length").alias("length"),
            F.max_by("next_at", "last_at").alias("next_at"),
        )
        .drop("_lane", "_streak")
    )


def merge_periods(
    periods: DataFrame, keys: Sequence[str], gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Merge each key's periods (``first_at`` to ``last_at``) that overlap or are less than ``gap`` apart.

    ``extra_aggs`` are aggregates such as sums and maxima, each aliased to its input column name. Periods
    that start in the same time bucket of size ``gap`` always merge, so they are pre-aggregated before the
    shuffle and the window processes at most one row per key and bucket.
    """
    agg_exprs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *extra_aggs,
    ]
    window = Window.partitionBy(*keys).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.groupBy(*keys, slot(F.col("first_at"), gap))
        .agg(*agg_exprs)
        .withColumn("_apart", F.col("first_at") - max_previous_end >= F.lit(gap))
        .withColumn("_period", F.count_if("_apart").over(window))
        .groupBy(*keys, "_period")
        .agg(*agg_exprs)
        .drop("_period")
    )
