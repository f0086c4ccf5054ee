"""Run the hourly job on a dataset directory. Tables are seeded from the dataset and stored under ``out_dir``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.collection.hourly import catch_up, run_collection
from skyledger.defaults import AS_OF
from skyledger.ingest.locations import CITIES
from skyledger.ingest.summaries import summarise_tables
from skyledger.schemas import WEATHER_TABLES
from skyledger.sources.dataset import Dataset
from skyledger.sources.warehouse import Warehouse
from skyledger.verification.temperature import build_scorecard


def _run_hourly_job(
    spark: SparkSession, data_dir: str, out_dir: str | None, as_of: datetime
) -> Warehouse:
    """Run the hourly job and return the warehouse, adding the cities table so that any report can run on it."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(out_dir, *WEATHER_TABLES)
    with warehouse.transaction():
        run_collection(warehouse, dataset.responses, dataset.locations, as_of)
        if not warehouse.exists(CITIES):
            warehouse.append(CITIES, dataset.locations)
    return warehouse


def collection_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the whole hourly job (load, expire, overwrite yesterday's rain) and summarise the tables."""
    return summarise_tables(_run_hourly_job(spark, data_dir, out_dir, as_of))


def catch_up_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missed runs as if each had been processed on schedule, and summarise the tables."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(out_dir, *WEATHER_TABLES)
    catch_up(warehouse, dataset.responses, dataset.locations)
    return summarise_tables(warehouse)


def collect_and_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the hourly job, then score the temperature forecasts in its output tables."""
    output_dataset = Dataset(
        spark, _run_hourly_job(spark, data_dir, out_dir, as_of).path
    )
    return build_scorecard(
        output_dataset.hourly_forecast,
        output_dataset.daily_forecast,
        output_dataset.observations,
    )
