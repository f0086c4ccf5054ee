"""Replay entry points: each streams a dataset's full tables through one job and returns its final table.

The rows arrive in several batches, and the job is stopped and resumed between them. Its tables are
stored under ``out_dir``.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.defaults import AS_OF
from skyledger.functions.clock import SECOND, slot
from skyledger.ingest.summaries import summarise_tables
from skyledger.schemas import WEATHER_TABLES
from skyledger.sources.dataset import Dataset
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import collection, forecasts, gauges, observations, providers
from skyledger.streaming.replay import replay


def _response_replay_source(data: Dataset) -> tuple[DataFrame, Column]:
    return data.responses, slot(F.col("landed_at"), SECOND)


def _table_replay_source(df: DataFrame) -> tuple[DataFrame, Column]:
    return df, F.col("id")


def _replay_into(
    warehouse: Warehouse,
    writer_factory: Callable[..., DataStreamWriter],
    *sources: tuple[DataFrame, Column]
) -> Warehouse:
    replay(sources, partial(writer_factory, warehouse=warehouse))
    return warehouse


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the hourly job over responses that arrive out of order, and summarise the final tables."""
    data = Dataset(spark, data_dir)
    writer_factory = partial(
        collection.collection_writer, locations=data.locations, clock=lambda: as_of
    )
    out_of_order_source = data.responses, F.hash("run_ts", "city")
    return summarise_tables(
        _replay_into(
            data.warehouse(out_dir, *WEATHER_TABLES),
            writer_factory,
            out_of_order_source,
        )
    )


def stream_provider_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute failure counts and response times per provider in sliding windows."""
    data = Dataset(spark, data_dir)
    warehouse = _replay_into(
        data.warehouse(out_dir),
        providers.provider_health_writer,
        _response_replay_source(data),
    )
    return warehouse.read(providers.PROVIDER_HEALTH)


def stream_gauge_hourly_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute hourly rainfall totals per gauge, reconciling overlapping and corrected readings."""
    data = Dataset(spark, data_dir)
    warehouse = _replay_into(
        data.warehouse(out_dir),
        gauges.hourly_totals_writer,
        _response_replay_source(data),
    )
    return warehouse.read(gauges.HOURLY_TOTALS)


def stream_silent_gauges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag polled gauges that have stopped reporting new readings."""
    data = Dataset(spark, data_dir)
    warehouse = _replay_into(
        data.warehouse(out_dir),
        gauges.gauge_activity_writer,
        _response_replay_source(data),
    )
    return warehouse.read(gauges.GAUGE_ACTIVITY)


def stream_current_conditions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest observation for each city."""
    data = Dataset(spark, data_dir)
    source = _table_replay_source(data.observations)
    warehouse = _replay_into(
        data.warehouse(out_dir), observations.current_conditions_writer, source
    )
    return warehouse.read(observations.CURRENT_CONDITIONS)


def stream_rain_spells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionise observations with rainfall into rain spells."""
    data = Dataset(spark, data_dir)
    warehouse = _replay_into(
        data.warehouse(out_dir),
        observations.rain_spells_writer,
        _table_replay_source(data.observations),
    )
    return warehouse.read(observations.RAIN_SPELLS)


def stream_forecast_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute daily temperature scores per city and model from the forecast and observation streams."""
    data = Dataset(spark, data_dir)
    sources = _table_replay_source(data.hourly_forecast), _table_replay_source(
        data.observations
    )
    warehouse = _replay_into(
        data.warehouse(out_dir), forecasts.forecast_scores_writer, *sources
    )
    return warehouse.read(forecasts.FORECAST_SCORES)


def stream_forecast_change_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return alerts for vintages that sharply revised a near-term daily maximum temperature."""
    data = Dataset(spark, data_dir)
    warehouse = _replay_into(
        data.warehouse(out_dir),
        forecasts.change_alerts_writer,
        _table_replay_source(data.daily_forecast),
    )
    return warehouse.read(forecasts.CHANGE_ALERTS)
