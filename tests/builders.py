"""Test data builders. All cities, gauges, URLs and response bodies are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.providers import LAYOUTS

RUN_TS = datetime(2024, 7, 1, 13, 1, 7, 123456)
MIDNIGHT = datetime(2024, 7, 1)

_ARROW_TYPES = {
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(hours=hours)


def make_arrow_table(
    columns: schemas.Columns, rows: Iterable[dict | tuple]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing dict keys become nulls."""
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(
    spark: SparkSession, columns: schemas.Columns, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(columns, rows), schemas.to_ddl(columns)
    )


def assign_ids(rows: Iterable[dict]) -> list[dict]:
    """Assign sequential ids in input order, preserving any existing ids."""
    return [{"id": row_id} | row for row_id, row in enumerate(rows, start=1)]


def stored(spark: SparkSession, table: schemas.Table, *rows: dict) -> DataFrame:
    return make_df(spark, table.content, assign_ids(rows))


def write_dataset(folder: Path, **rows: list[dict]) -> str:
    """Write a Parquet dataset of the given rows with sequential ids. Other tables, except endpoints, are empty."""
    tables = {table.name: table.content for table in schemas.WEATHER_TABLES}
    tables |= {
        name: getattr(schemas, name.upper())
        for name in ("gauge_readings", "locations", "responses")
    }
    for name, columns in tables.items():
        pq.write_table(
            make_arrow_table(columns, assign_ids(rows.get(name, []))),
            folder / f"{name}.parquet",
        )
    pq.write_table(
        make_arrow_table(schemas.ENDPOINTS, make_endpoint_rows()),
        folder / "endpoints.parquet",
    )
    return str(folder)


def make_reading(
    station_id: str, hours: float, rainfall: float | None, provider: str = "DEFRA"
) -> dict:
    return {
        "provider": provider,
        "station_id": station_id,
        "reading_time": at(hours),
        "rainfall": rainfall,
    }


def observed(hours: float, city: str | None = "Alder", **values) -> dict:
    return {
        "city": city,
        "valid_date": at(hours).date(),
        "valid_time": f"{at(hours):%H:%M:%S}",
    } | values


def forecast(
    valid_hours: float,
    taken_hours: float,
    model: str = "MetOffice",
    city: str = "Alder",
    **values,
) -> dict:
    """Build a row for the hourly or daily forecast table."""
    return (
        observed(valid_hours, city)
        | {"model": model, "forecast_taken": at(taken_hours)}
        | values
    )


def city(
    name: str, stations: list | None = None, country: str | None = "England", **settings
) -> dict:
    return {"city": name, "country": country, "rainfall_stations": stations} | settings


def locations(spark: SparkSession, *cities: dict) -> DataFrame:
    return make_df(spark, schemas.LOCATIONS, cities)


def make_endpoint_rows() -> list[tuple]:
    return [
        (
            layout.feed,
            name,
            f"https://{name}.example/",
            "key-header",
            "m/s" if name == "MetOffice" else "km/h",
        )
        for layout in LAYOUTS
        for name in layout.providers
    ]


def make_response(feed: str, provider: str, body, **overrides) -> dict:
    """Build a response row, by default a successful first attempt. Non-null, non-string bodies are JSON-encoded."""
    row = {
        "run_ts": RUN_TS,
        "city": "Alder",
        "feed": feed,
        "provider": provider,
        "attempt": 1,
        "status": 200,
    }
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return (
        row | {"body": text, "landed_at": overrides.get("run_ts", RUN_TS)} | overrides
    )


def responses(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.RESPONSES, rows)


def make_gauge_response(
    station_id: str, values: list, start: float = 0, **overrides
) -> dict:
    """Build a DEFRA gauge response with readings every 15 minutes, beginning ``start`` hours after midnight."""
    items = [
        {"dateTime": f"{at(start + n / 4).isoformat()}Z", "value": value}
        for n, value in enumerate(values)
    ]
    return make_response(
        "rainfall", "DEFRA", {"items": items}, station_id=station_id, **overrides
    )


def make_met_office_body(*records: dict) -> dict:
    return {"features": [{"properties": {"timeSeries": list(records)}}]}


def make_full_run(
    run_ts: datetime, city_name: str = "Alder", rain: float = 1.0
) -> list[dict]:
    """Build responses for all three tables, plus one failure. Forecasts cover the run date and the previous day."""
    run_fields = {"run_ts": run_ts, "city": city_name}
    days = [f"{run_ts.date() - timedelta(days=days_ago)}T12:00Z" for days_ago in (1, 0)]
    hourly = make_met_office_body(
        *({"time": day, "totalPrecipAmount": rain} for day in days)
    )
    daily = make_met_office_body(
        *({"time": day, "dayMaxScreenTemperature": 20} for day in days)
    )
    return [
        make_response(
            "observation",
            "MetOffice",
            [{"datetime": f"{run_ts:%Y-%m-%dT%H}:00Z", "temperature": 9}],
            **run_fields,
        ),
        make_gauge_response("007", [0, rain], **run_fields),
        make_response("hourly", "MetOffice", hourly, **run_fields),
        make_response("daily", "MetOffice", daily, **run_fields),
        make_response("daily", "AccuWeather", None, status=503, **run_fields),
    ]
