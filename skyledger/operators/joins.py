"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import slot
from skyledger.sources.scratch import materialise

BROADCAST_ROWS = 200_000
"""Maximum row count to broadcast. For narrow rows this is at most a few tens of megabytes."""


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """Return whether ``df`` has at most ``max_rows`` rows. Counting stops once the limit is exceeded."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most ``max_rows`` rows.

    Otherwise hint a sort-merge join, where adaptive query execution (AQE) splits skewed partitions. Rows are
    counted because Spark's size estimate ignores the rows that ``explode`` adds.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df.hint("merge")


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a per-key lookup table.

    AQE will not split a skewed partition when the other side comes directly from an aggregation on
    the join keys, so the lookup is materialised first. This also makes it cheap to count.
    """
    return df.join(broadcast_if_small(materialise(lookup)), list(keys), how)


def join_as_of(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join each row to the latest ``history`` row with the same key at or before its timestamp.

    Both sides must have ``ts_col``, which must be unique per key in ``history``. Rows with no match within
    ``tolerance`` are dropped. The sides are merged in one sorted pass per key and time bucket, which
    avoids generating candidate pairs or sending all rows for a key to one task.
    """
    value_cols = [name for name in history.columns if name not in (*keys, ts_col)]
    bucket = slot(F.col(ts_col), tolerance)
    bucketed_history = history.select(
        *keys,
        ts_col,
        F.struct(ts_col, *value_cols).alias("_offer"),
        F.explode(F.array(bucket, bucket + 1)).alias("_slot"),
    )
    running_window = (
        Window.partitionBy(*keys, "_slot")
        .orderBy(ts_col, F.col("_offer").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumn("_slot", bucket)
        .unionByName(bucketed_history, allowMissingColumns=True)
        .withColumn("_match", F.last("_offer", ignorenulls=True).over(running_window))
        .filter(
            F.col("_offer").isNull()
            & (F.col(ts_col) - F.col("_match")[ts_col] <= F.lit(tolerance))
        )
        .select(
            *df.columns, *(F.col("_match")[name].alias(name) for name in value_cols)
        )
    )
