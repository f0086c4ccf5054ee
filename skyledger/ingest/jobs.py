"""Ingest job entry points. Each job reads a dataset directory and writes any output tables under ``out_dir``."""

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.ingest import (
    attempts,
    forecasts,
    gauges,
    legacy,
    loader,
    locations,
    observations,
)
from skyledger.ingest.bodies import validate_requests
from skyledger.ingest.summaries import summarise_tables
from skyledger.providers import (
    ACCUWEATHER,
    DAILY,
    DEFRA,
    ECMWF,
    GFS,
    HOURLY,
    MET_OFFICE,
    MODELS,
    NRW,
    OBSERVATION,
    RAINFALL,
    SEPA,
)
from skyledger.schemas import (
    DAILY_FORECAST,
    HOURLY_FORECAST,
    OBSERVATIONS,
    REQUEST,
    WEATHER_TABLES,
    Table,
)
from skyledger.sources.dataset import Dataset
from skyledger.sources.landing import land_responses, read_landed
from skyledger.sources.scratch import make_scratch_path


def _read_responses(
    spark: SparkSession, data_dir: str, feed: str, *providers: str
) -> DataFrame:
    responses = Dataset(spark, data_dir).responses.filter(F.col("feed") == feed)
    return (
        responses.filter(F.col("provider").isin(*providers)) if providers else responses
    )


def _read_validated_requests(
    spark: SparkSession, data_dir: str, feed: str, *providers: str
) -> DataFrame:
    return validate_requests(_read_responses(spark, data_dir, feed, *providers))


def scan_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land all responses as JSON Lines and read them back with each body's size and SHA-256 digest.

    Each call writes to a new subdirectory of ``out_dir``.
    """
    landing_path = (
        f"{out_dir}/landing-{uuid4().hex}"
        if out_dir
        else make_scratch_path(spark, "landing")
    )
    land_responses(Dataset(spark, data_dir).responses, landing_path)
    return read_landed(spark, landing_path).select(
        *("run_date", *REQUEST, "attempt", "status", "elapsed_ms", "landed_at"),
        F.octet_length("body").cast("bigint").alias("body_bytes"),
        F.sha2("body", 256).alias("body_sha256"),
    )


def successful_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first successful response to each request within its retry limit."""
    return attempts.successful_responses(Dataset(spark, data_dir).responses)


def rejected_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine requests that load no rows and return them with their rejection reasons."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(out_dir)
    loader.quarantine_requests(warehouse, dataset.responses, dataset.endpoints)
    return warehouse.read(loader.REJECTED_REQUESTS)


def stamp_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model and forecast vintage assigned to each successful forecast request."""
    responses = Dataset(spark, data_dir).responses.filter(
        attempts.is_forecast() & F.col("provider").isin(*MODELS)
    )
    with_provenance = forecasts.add_provenance(attempts.successful_responses(responses))
    return with_provenance.select("run_ts", "city", "feed", "model", "forecast_taken")


def accuweather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly forecast rows from AccuWeather responses."""
    return forecasts.build_hourly_rows(
        _read_validated_requests(spark, data_dir, HOURLY, ACCUWEATHER)
    )


def accuweather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily forecast rows from AccuWeather responses, using the daytime wind and rain values."""
    return forecasts.build_daily_rows(
        _read_validated_requests(spark, data_dir, DAILY, ACCUWEATHER)
    )


def openmeteo_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly forecast rows for both OpenMeteo models (ECMWF and GFS)."""
    return forecasts.build_hourly_rows(
        _read_validated_requests(spark, data_dir, HOURLY, ECMWF, GFS)
    )


def openmeteo_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily forecast rows for both OpenMeteo models (ECMWF and GFS)."""
    return forecasts.build_daily_rows(
        _read_validated_requests(spark, data_dir, DAILY, ECMWF, GFS)
    )


def metoffice_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly forecast rows from MetOffice responses."""
    return forecasts.build_hourly_rows(
        _read_validated_requests(spark, data_dir, HOURLY, MET_OFFICE)
    )


def metoffice_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily forecast rows from MetOffice responses, which do not include rain volume."""
    return forecasts.build_daily_rows(
        _read_validated_requests(spark, data_dir, DAILY, MET_OFFICE)
    )


def hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly forecasts from all four models in a common schema, without writing them."""
    return forecasts.build_hourly_rows(
        _read_validated_requests(spark, data_dir, HOURLY)
    )


def daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily forecasts from all four models in a common schema, without writing them."""
    return forecasts.build_daily_rows(_read_validated_requests(spark, data_dir, DAILY))


def harmonised_hourly_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed hourly forecasts with times normalised to UTC and wind speeds to m/s."""
    return forecasts.build_harmonised_hourly_rows(
        _read_validated_requests(spark, data_dir, HOURLY),
        Dataset(spark, data_dir).endpoints,
    )


def defra_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings array for each successful DEFRA (England) gauge request."""
    return gauges.extract_reading_lists(
        _read_responses(spark, data_dir, RAINFALL, DEFRA)
    )


def nrw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings array for each successful NRW (Wales) gauge request."""
    return gauges.extract_reading_lists(_read_responses(spark, data_dir, RAINFALL, NRW))


def sepa_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings array for each successful SEPA (Scotland) gauge request."""
    return gauges.extract_reading_lists(
        _read_responses(spark, data_dir, RAINFALL, SEPA)
    )


def last_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last four readings from each valid gauge response per run."""
    return gauges.get_last_readings(_read_validated_requests(spark, data_dir, RAINFALL))


def station_rain_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum, minimum and mean of each gauge's last readings per run."""
    return gauges.station_rain_stats(
        _read_validated_requests(spark, data_dir, RAINFALL)
    )


def city_rain_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rainfall across each city's configured gauges per run."""
    return gauges.city_rain_stats(
        _read_validated_requests(spark, data_dir, RAINFALL),
        Dataset(spark, data_dir).locations,
    )


def latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather station record per run and city."""
    return observations.get_latest_observations(
        _read_validated_requests(spark, data_dir, OBSERVATION)
    )


def city_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation and rainfall statistics per run and city, without writing them."""
    dataset = Dataset(spark, data_dir)
    return observations.build_observation_rows(
        validate_requests(dataset.responses), dataset.locations
    )


def _load_table(
    spark: SparkSession, data_dir: str, out_dir: str | None, table: Table
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(out_dir, table)
    previous_max_id = warehouse.highest_id(table)
    loader.load_responses(
        warehouse,
        dataset.responses,
        dataset.locations if table is OBSERVATIONS else None,
        [table],
    )
    lineage_cols = [
        col
        for col in ("run_ts", "city", "model", "record_no", "forecast_taken")
        if col in table.columns
    ]
    value_cols = [col for col in table.values if col not in lineage_cols]
    return (
        warehouse.read(table)
        .filter(F.col("id") > previous_max_id)
        .select(*lineage_cols, *value_cols)
    )


def load_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the landed observations to their table and return the new rows."""
    return _load_table(spark, data_dir, out_dir, OBSERVATIONS)


def load_hourly_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the landed hourly forecasts to their table and return the new rows."""
    return _load_table(spark, data_dir, out_dir, HOURLY_FORECAST)


def load_daily_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the landed daily forecasts to their table and return the new rows."""
    return _load_table(spark, data_dir, out_dir, DAILY_FORECAST)


def append_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append all landed responses to the three weather tables and summarise the tables. Skips maintenance."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(out_dir, *WEATHER_TABLES)
    loader.load_responses(warehouse, dataset.responses, dataset.locations)
    return summarise_tables(warehouse)


def assign_row_id(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append all landed responses, continuing each table's ID sequence, and return the IDs of the loaded rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(out_dir, *WEATHER_TABLES)
    loader.load_responses(warehouse, dataset.responses, dataset.locations)
    output_cols = ("run_ts", "city", "model", "record_no", "id")
    loaded_dfs = (
        warehouse.read(table)
        .filter(F.col("run_ts").isNotNull())
        .select(
            F.lit(table.name),
            *(col if col in table.columns else F.lit(None) for col in output_cols),
        )
        for table in WEATHER_TABLES
    )
    return reduce(DataFrame.union, loaded_dfs).toDF("table_name", *output_cols)


def conform_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import rows with legacy column names into the three weather tables and return the imported lines."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(out_dir)
    legacy.import_legacy_rows(warehouse, dataset.legacy_rows)
    return warehouse.read(legacy.IMPORTED_LINES)


def locations_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the settings files into one row per file and city."""
    return locations.parse_location_files(Dataset(spark, data_dir).location_files)


def route_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city's configured gauges to the provider for its country."""
    return locations.route_stations(Dataset(spark, data_dir).locations)


def merge_location_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the saved settings files into the locations table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(out_dir)
    locations.merge_location_files(warehouse, dataset.location_files, dataset.locations)
    return warehouse.read(locations.CITIES).drop("saved_at")
