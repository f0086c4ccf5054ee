"""Import JSON rows exported from a legacy store, mapping its column names to the current schema."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.parsing import (
    is_finite,
    parse_json_object,
    measure,
    wall_clock,
    quote_json_numbers,
)
from skyledger.operators.columns import with_column_no_pushdown
from skyledger.schemas import OBSERVATIONS, WEATHER_TABLES, Table, double_columns
from skyledger.session import run_concurrently
from skyledger.sources.scratch import staged
from skyledger.sources.warehouse import Warehouse

_MEASURES = (
    "temperature",
    "min_temperature",
    "max_temperature",
    "wind_speed",
    "wind_direction",
    "rain_probability",
    "rain_volume",
    "max_rainfall",
    "min_rainfall",
    "avg_rainfall",
)

IMPORTED_LINES = Table(
    "imported_lines",
    {
        "line_id": "bigint",
        "target_table": "string",
        "valid_date": "date",
        "valid_time": "string",
    }
    | {"city": "string", "model": "string", "forecast_taken": "timestamp_ntz"}
    | double_columns(*_MEASURES[:5])
    | {"wind_direction_text": "string"}
    | double_columns(*_MEASURES[5:]),
)
"""Parsed values of each imported line. Observed wind directions are strings, so they use a separate column."""

REJECTED_LINES = Table(
    "rejected_lines",
    {
        "line_id": "bigint",
        "target_table": "string",
        "row_json": "string",
        "reason": "string",
    },
)


def _legacy_field(legacy_name: str, target_column: str, data_type: str) -> Column:
    """Return a legacy field's raw string, or null if the line's target table has no column of that name and type."""
    table_names = [
        table.name
        for table in WEATHER_TABLES
        if table.columns.get(target_column) == data_type
    ]
    return F.when(F.col("target_table").isin(table_names), F.col("fields")[legacy_name])


def conform_lines(legacy_rows: DataFrame) -> DataFrame:
    """Parse each line into the ``IMPORTED_LINES`` columns and add a rejection ``reason`` (null if valid)."""
    raw_date = _legacy_field("Date", "valid_date", "date")
    raw_time = _legacy_field("Time", "valid_time", "string")
    raw_forecast_taken = _legacy_field(
        "ForecastTaken", "forecast_taken", "timestamp_ntz"
    )
    is_time_of_day = raw_time.rlike(r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?\z")
    columns = {
        "valid_date": wall_clock(raw_date).cast("date"),
        "valid_time": F.when(is_time_of_day, F.substring(raw_time, 1, 8)),
        "city": _legacy_field("city", "city", "string"),
        "model": F.coalesce(
            *(
                _legacy_field(name, "model", "string")
                for name in ("model", "Model", "Source")
            )
        ),
        "forecast_taken": wall_clock(raw_forecast_taken),
        "wind_direction_text": _legacy_field(
            "WindDirection", "wind_direction", "string"
        ),
    }
    columns |= {
        name: measure(_legacy_field(name.title().replace("_", ""), name, "double"))
        for name in _MEASURES
    }
    reason = (
        F.when(
            ~F.col("target_table").isin([table.name for table in WEATHER_TABLES]),
            "unknown_table",
        )
        .when(F.col("fields").isNull(), "not_a_json_object")
        .when(raw_date.isNotNull() & F.col("valid_date").isNull(), "bad_date")
        .when(raw_time.isNotNull() & F.col("valid_time").isNull(), "bad_time")
        .when(
            raw_forecast_taken.isNotNull() & F.col("forecast_taken").isNull(),
            "bad_time",
        )
        .when(reduce(or_, (~is_finite(F.col(name)) for name in _MEASURES)), "bad_value")
    )
    lines = legacy_rows.withColumn(
        "fields", quote_json_numbers(F.col("row_json"), "WindDirection")
    )
    lines = with_column_no_pushdown(
        lines, "fields", parse_json_object("fields", "map<string, string>")
    )
    return lines.withColumns(columns).withColumn("reason", reason)


def import_legacy_rows(warehouse: Warehouse, legacy_rows: DataFrame) -> None:
    """Insert valid lines into their weather tables with new IDs and quarantine invalid lines.

    The import is idempotent: lines whose ``line_id`` has already been processed are skipped.
    """
    with warehouse.transaction():
        seen = (
            warehouse.read(IMPORTED_LINES)
            .select("line_id")
            .union(warehouse.read(REJECTED_LINES).select("line_id"))
        )
        with staged(
            conform_lines(legacy_rows.join(seen, "line_id", "left_anti"))
        ) as lines:
            valid_lines = lines.filter(F.col("reason").isNull())
            write_tasks = [
                partial(warehouse.append, IMPORTED_LINES, valid_lines),
                partial(
                    warehouse.append,
                    REJECTED_LINES,
                    lines.filter(F.col("reason").isNotNull()),
                ),
            ]
            for table in WEATHER_TABLES:
                table_rows = valid_lines.filter(F.col("target_table") == table.name)
                if table is OBSERVATIONS:
                    table_rows = table_rows.withColumn(
                        "wind_direction", F.col("wind_direction_text")
                    )
                write_tasks.append(partial(warehouse.insert, table, table_rows))
            run_concurrently(warehouse.spark, write_tasks)
