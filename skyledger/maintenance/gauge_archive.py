"""Build one corrected time series per gauge from the gauge networks' overlapping responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.ingest.gauges import GAUGE_KEY, extract_valid_readings
from skyledger.schemas import Table
from skyledger.sources.warehouse import Warehouse

GAUGE_ARCHIVE = Table(
    "gauge_archive",
    {
        "provider": "string",
        "station_id": "string",
        "reading_time": "timestamp_ntz",
        "rainfall": "double",
    }
    | {
        "first_run": "timestamp_ntz",
        "last_run": "timestamp_ntz",
        "corrected": "boolean",
    },
    day="reading_time - interval 1 microsecond",
)
"""A reading covers the preceding interval, so a midnight reading belongs to the previous day's partition."""


def _to_archive_rows(responses: DataFrame) -> DataFrame:
    run = F.col("run_ts")
    return extract_valid_readings(responses).withColumns(
        {"first_run": run, "last_run": run, "corrected": F.lit(False)}
    )


def _deduplicate_readings(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*GAUGE_KEY, "reading_time").agg(
        F.max(F.struct("last_run", "rainfall"))["rainfall"].alias("rainfall"),
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
        (F.bool_or("corrected") | (F.min("rainfall") != F.max("rainfall"))).alias(
            "corrected"
        ),
    )


def get_latest_readings(responses: DataFrame) -> DataFrame:
    """Return the latest run's reading per gauge and reading time, breaking ties by highest rainfall."""
    return _deduplicate_readings(_to_archive_rows(responses))


def merge_gauge_readings(
    warehouse: Warehouse, responses: DataFrame, archive: Table = GAUGE_ARCHIVE
) -> set[str]:
    """Upsert readings from additional runs into the archive and return the affected partitions.

    The merge is idempotent, and runs may arrive in any order.
    """
    with warehouse.transaction():
        return warehouse.merge(
            archive, _to_archive_rows(responses), _deduplicate_readings
        )
