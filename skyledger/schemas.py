"""Schemas of the input tables and the three weather tables. All timestamps are timezone-naive UTC."""

from dataclasses import dataclass, replace

Columns = dict[str, str]
"""Ordered mapping of column names to Spark SQL types."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def double_columns(*names: str) -> Columns:
    """Map each column name to the ``double`` type."""
    return dict.fromkeys(names, "double")


@dataclass(frozen=True, eq=False)
class Table:
    """Schema and partitioning of a warehouse table."""

    name: str
    columns: Columns
    day: str = "null"
    """SQL expression for the date or timestamp used to partition rows by day."""
    part: str | None = None
    """SQL expression that subpartitions each day, so that updates rewrite less data."""
    lineage: tuple[str, ...] = ()
    """Metadata columns that record where a row came from."""
    serial: bool = False
    """Whether ``id`` is a surrogate key that the warehouse generates on insert."""
    gather_days: bool = False
    """Whether to shuffle by partition before writing. Avoids small files in tables with many partitions."""

    @property
    def content(self) -> Columns:
        """The non-lineage columns, as held by exports and external stores of this table."""
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if name not in self.lineage
        }

    @property
    def values(self) -> Columns:
        """The content columns, excluding the generated ``id``."""
        return {
            name: data_type for name, data_type in self.content.items() if name != "id"
        }

    def annotated(self, **columns: str) -> "Table":
        """Return a copy with extra lineage columns, which are not visible to readers of the base table."""
        return replace(
            self, columns=self.columns | columns, lineage=(*self.lineage, *columns)
        )


REQUEST = {
    "run_ts": "timestamp_ntz",
    "city": "string",
    "feed": "string",
    "provider": "string",
    "station_id": "string",
}
"""Key columns of a request. ``station_id`` is null outside the rainfall feed."""

RESPONSES = REQUEST | {
    "attempt": "int",
    "status": "int",
    "body": "string",
    "elapsed_ms": "int",
    "landed_at": "timestamp_ntz",
}

ENDPOINTS = dict.fromkeys(
    ("feed", "provider", "base_url", "credential_header", "wind_unit"), "string"
)

CITY_SETTINGS = {
    "latitude": "string",
    "longitude": "string",
    "locationkey": "string",
    "country": "string",
    "rainfall_stations": "array<string>",
    "geohash": "string",
}

LOCATIONS = {"city": "string"} | CITY_SETTINGS

LOCATION_FILES = {
    "file_id": "bigint",
    "saved_at": "timestamp_ntz",
    "file_json": "string",
}

LEGACY_ROWS = {"line_id": "bigint", "target_table": "string", "row_json": "string"}

GAUGE_READINGS = {
    "id": "bigint",
    "provider": "string",
    "station_id": "string",
    "reading_time": "timestamp_ntz",
    "rainfall": "double",
}

HOURLY_MEASURES = (
    "temperature",
    "wind_speed",
    "wind_direction",
    "rain_probability",
    "rain_volume",
)
DAILY_MEASURES = ("min_temperature", "max_temperature", *HOURLY_MEASURES[1:])

# Each weather table is partitioned by the column that its retention period is based on.
OBSERVATIONS = Table(
    "observations",
    {"id": "bigint", "valid_date": "date", "valid_time": "string", "city": "string"}
    | double_columns("temperature", "wind_speed")
    | {"wind_direction": "string"}
    | double_columns("max_rainfall", "min_rainfall", "avg_rainfall")
    | {"run_ts": "timestamp_ntz"},
    day="valid_date",
    lineage=("run_ts",),
    serial=True,
)

HOURLY_FORECAST = Table(
    "hourly_forecast",
    {"id": "bigint", "valid_date": "date", "valid_time": "string", "city": "string"}
    | {"model": "string", "forecast_taken": "timestamp_ntz"}
    | double_columns(*HOURLY_MEASURES)
    | {"run_ts": "timestamp_ntz", "record_no": "int"},
    day="forecast_taken",
    lineage=("run_ts", "record_no"),
    serial=True,
)

DAILY_FORECAST = Table(
    "daily_forecast",
    {"id": "bigint", "valid_date": "date", "city": "string"}
    | {"model": "string", "forecast_taken": "timestamp_ntz"}
    | double_columns(*DAILY_MEASURES)
    | {"run_ts": "timestamp_ntz", "record_no": "int"},
    day="forecast_taken",
    part="valid_date",
    lineage=("run_ts", "record_no"),
    serial=True,
    gather_days=True,
)

WEATHER_TABLES = (OBSERVATIONS, HOURLY_FORECAST, DAILY_FORECAST)
