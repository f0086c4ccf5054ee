"""Streaming hourly totals and inactivity alerts for rain gauges."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.clock import HOUR, ceil_to
from skyledger.ingest.attempts import is_successful_attempt
from skyledger.ingest.gauges import GAUGE_KEY, is_gauge_request, with_reading_times
from skyledger.maintenance.gauge_archive import GAUGE_ARCHIVE, merge_gauge_readings
from skyledger.schemas import Table
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.sink import commit_each_batch

SILENT_AFTER = 3 * HOUR

_GAUGE_COLUMNS = dict.fromkeys(GAUGE_KEY, "string")

LIVE_READINGS = replace(
    GAUGE_ARCHIVE,
    name="live_gauge_readings",
    part=f"hour({GAUGE_ARCHIVE.day})",
    gather_days=True,
)
"""The gauge archive partitioned by hour, since a stream updates it far more often than a nightly merge."""
HOURLY_TOTALS = Table(
    "gauge_hourly_totals",
    _GAUGE_COLUMNS
    | {"hour_end": "timestamp_ntz", "readings": "bigint", "rainfall": "double"},
    day="hour_end - interval 1 microsecond",
    part="hour(hour_end - interval 1 microsecond)",
    gather_days=True,
)
GAUGE_ACTIVITY = Table(
    "gauge_activity",
    _GAUGE_COLUMNS
    | {
        "last_polled": "timestamp_ntz",
        "last_reading": "timestamp_ntz",
        "silent": "boolean",
    },
)


def compute_hourly_totals(readings: DataFrame) -> DataFrame:
    """Sum reconciled readings per gauge and hour, rounding reading times up to the hour."""
    hour_end = ceil_to(F.col("reading_time"), HOUR).alias("hour_end")
    return readings.groupBy(*GAUGE_KEY, hour_end).agg(
        F.count("*").alias("readings"), F.sum("rainfall").alias("rainfall")
    )


def hourly_totals_writer(
    responses: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain ``HOURLY_TOTALS``, accounting for overlapping reading lists and corrections from later runs.

    Each batch is merged into ``LIVE_READINGS``, and only the affected hours are recomputed.
    """

    def update_totals(batch: DataFrame) -> None:
        hours = merge_gauge_readings(warehouse, batch, LIVE_READINGS)
        warehouse.replace(
            HOURLY_TOTALS,
            compute_hourly_totals(warehouse.read(LIVE_READINGS, hours)),
            hours,
        )

    return commit_each_batch(
        responses.filter(is_gauge_request()),
        warehouse,
        HOURLY_TOTALS.name,
        update_totals,
    )


def _get_latest_activity(polls: DataFrame) -> DataFrame:
    last_polled = F.max("last_polled")
    last_reading = F.max("last_reading")
    is_silent = last_reading.isNull() | (
        last_polled - last_reading > F.lit(SILENT_AFTER)
    )
    return polls.groupBy(*GAUGE_KEY).agg(
        last_polled.alias("last_polled"),
        last_reading.alias("last_reading"),
        is_silent.alias("silent"),
    )


def gauge_activity_writer(
    responses: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain each gauge's latest poll and reading timestamps in ``GAUGE_ACTIVITY``.

    A gauge is ``silent`` if it has no readings, or its latest reading lags its latest poll by more than ``SILENT_AFTER``.
    """
    polls = responses.filter(is_gauge_request() & F.col("station_id").isNotNull())
    polls = with_reading_times(
        polls.withColumn("body", F.when(is_successful_attempt(), F.col("body")))
    )
    polls = polls.withColumns(
        {"last_polled": F.col("run_ts"), "last_reading": F.array_max("reading_times")}
    )

    def upsert(updates: DataFrame) -> None:
        warehouse.merge(GAUGE_ACTIVITY, updates, _get_latest_activity)

    return commit_each_batch(
        _get_latest_activity(polls), warehouse, GAUGE_ACTIVITY.name, upsert
    )
