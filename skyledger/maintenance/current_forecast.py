"""A serving table with the latest hourly forecast for each city, model and hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import HOURLY_MEASURES, Table, double_columns
from skyledger.sources.warehouse import Warehouse

_KEY = {
    "city": "string",
    "model": "string",
    "valid_date": "date",
    "valid_time": "string",
}
_PRECEDENCE = {
    "forecast_taken": "timestamp_ntz",
    "run_ts": "timestamp_ntz",
    "sequence": "bigint",
}

CURRENT_FORECAST = Table(
    "current_forecast",
    _KEY | _PRECEDENCE | double_columns(*HOURLY_MEASURES) | {"was_stored": "boolean"},
    day="valid_date",
)
"""Each row stores its precedence columns, so merges are order-independent and idempotent."""


def _get_latest_forecasts(rows: DataFrame) -> DataFrame:
    # Stored rows have a null run_ts, which sorts lowest, so landed rows take precedence within a vintage.
    latest_record = F.max(F.struct(*_PRECEDENCE, *HOURLY_MEASURES)).alias("winner")
    latest_df = rows.groupBy(*_KEY).agg(
        latest_record, F.bool_or("was_stored").alias("was_stored")
    )
    return latest_df.select(*_KEY, "winner.*", "was_stored")


def _merge(warehouse: Warehouse, updates: DataFrame) -> None:
    with warehouse.transaction():
        warehouse.merge(
            CURRENT_FORECAST,
            updates.dropna(subset=[*_KEY, "forecast_taken"]),
            _get_latest_forecasts,
        )


def merge_stored_forecasts(warehouse: Warehouse, hourly_forecast: DataFrame) -> None:
    """Upsert rows from the hourly table, keeping the latest vintage and breaking ties by highest id."""
    stored = hourly_forecast.drop("run_ts")
    _merge(
        warehouse,
        stored.withColumns({"sequence": F.col("id"), "was_stored": F.lit(True)}),
    )


def merge_landed_forecasts(warehouse: Warehouse, hourly_rows: DataFrame) -> None:
    """Upsert newly decoded rows, keeping the latest vintage and breaking ties by latest run, then latest record."""
    _merge(
        warehouse,
        hourly_rows.withColumns(
            {"sequence": F.col("record_no"), "was_stored": F.lit(False)}
        ),
    )


def read_current_forecast(warehouse: Warehouse) -> DataFrame:
    """Read the serving table, labelling each row as ``kept``, ``updated`` or ``inserted`` by landed runs."""
    outcome = (
        F.when(F.col("run_ts").isNull(), "kept")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return warehouse.read(CURRENT_FORECAST).select(
        *_KEY, "forecast_taken", *HOURLY_MEASURES, outcome.alias("outcome")
    )
