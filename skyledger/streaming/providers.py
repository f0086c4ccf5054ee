"""Streaming provider health metrics over sliding windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.clock import MINUTE
from skyledger.ingest.attempts import distinct_attempts
from skyledger.schemas import REQUEST, Table
from skyledger.sources.scratch import staged
from skyledger.sources.warehouse import Warehouse, collect_days
from skyledger.streaming.sink import commit_each_batch

LATE_AFTER = 30 * MINUTE

_WINDOW_COLUMNS = {
    "window_start": "timestamp_ntz",
    "feed": "string",
    "provider": "string",
}
_COUNT_COLUMNS = dict.fromkeys(("attempts", "failures", "late_attempts"), "bigint")

PROVIDER_HEALTH = Table(
    "provider_health",
    _WINDOW_COLUMNS | _COUNT_COLUMNS | {"slowest_ms": "int"},
    day="window_start",
)
PROCESSED_ATTEMPTS = Table(
    "counted_attempts", REQUEST | {"attempt": "int"}, day="run_ts"
)


def _assign_windows(attempts: DataFrame) -> DataFrame:
    return attempts.select(
        F.window("landed_at", "1 hour", "15 minutes")["start"].alias("window_start"),
        "feed",
        "provider",
        F.lit(1).alias("attempts"),
        (~F.col("status").eqNullSafe(200)).alias("failures"),
        (F.col("landed_at") - F.col("run_ts") > F.lit(LATE_AFTER)).alias(
            "late_attempts"
        ),
        F.col("elapsed_ms").alias("slowest_ms"),
    )


def _aggregate_windows(windows: DataFrame) -> DataFrame:
    counts = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return windows.groupBy(*_WINDOW_COLUMNS).agg(
        *counts, F.max("slowest_ms").alias("slowest_ms")
    )


def provider_health_writer(
    responses: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain attempt, failure and late-arrival counts and maximum latency per provider in ``PROVIDER_HEALTH``.

    Uses one-hour windows on ``landed_at`` that slide every 15 minutes. Attempts are deduplicated across
    batches, so each is counted only in the first batch that contains it.
    """

    def count_new_attempts(batch: DataFrame) -> None:
        attempts = distinct_attempts(batch, "status", "elapsed_ms", "landed_at")
        processed = warehouse.read(
            PROCESSED_ATTEMPTS, collect_days(PROCESSED_ATTEMPTS, batch)
        )
        join_condition = [
            attempts[name].eqNullSafe(processed[name])
            for name in PROCESSED_ATTEMPTS.columns
        ]
        with staged(
            attempts.join(processed, join_condition, "left_anti")
        ) as new_attempts:
            warehouse.append(PROCESSED_ATTEMPTS, new_attempts)
            warehouse.merge(
                PROVIDER_HEALTH, _assign_windows(new_attempts), _aggregate_windows
            )

    stream = responses.drop("body")
    return commit_each_batch(
        stream, warehouse, PROVIDER_HEALTH.name, count_new_attempts, PROCESSED_ATTEMPTS
    )
