"""Streaming current conditions and rain spell sessionisation."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.clock import DAY, HOUR
from skyledger.operators.sequences import merge_periods
from skyledger.operators.series import with_valid_at
from skyledger.schemas import Table, double_columns
from skyledger.session import run_concurrently
from skyledger.sources.scratch import staged
from skyledger.sources.warehouse import Warehouse, collect_days
from skyledger.streaming.sink import commit_each_batch

SPELL_GAP = 3 * HOUR
"""Session gap: consecutive wet observations at least this far apart belong to different spells."""

_CONDITION_COLUMNS = double_columns("temperature", "wind_speed") | {
    "wind_direction": "string",
    "avg_rainfall": "double",
}

CURRENT_CONDITIONS = Table(
    "current_conditions",
    {"city": "string", "id": "bigint", "observed_at": "timestamp_ntz"}
    | _CONDITION_COLUMNS
    | {"rows_seen": "bigint"},
)
PROCESSED_OBSERVATIONS = Table(
    "counted_observations",
    {"id": "bigint", "observed_at": "timestamp_ntz"},
    day="observed_at",
    gather_days=True,
)
RAIN_SPELLS = Table(
    "rain_spells",
    {"city": "string", "started_at": "timestamp_ntz", "ended_at": "timestamp_ntz"}
    | {"wet_moments": "bigint", "peak_rainfall": "double"},
    day="ended_at",
    gather_days=True,
)
WET_TIMESTAMPS = Table(
    "wet_moments",
    {"city": "string", "valid_at": "timestamp_ntz"},
    day="valid_at",
    gather_days=True,
)


def _get_latest_per_city(rows: DataFrame) -> DataFrame:
    latest = F.max(F.struct("observed_at", "id", *_CONDITION_COLUMNS)).alias("newest")
    return (
        rows.groupBy("city")
        .agg(latest, F.sum("rows_seen").alias("rows_seen"))
        .select("*", "newest.*")
    )


def current_conditions_writer(
    observations: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain each city's latest observation in ``CURRENT_CONDITIONS``. Late rows never overwrite newer ones.

    All state is in the warehouse, so any later stream can continue updating the table. Rows are deduplicated by id.
    """

    def upsert(batch: DataFrame) -> None:
        processed = warehouse.read(
            PROCESSED_OBSERVATIONS, collect_days(PROCESSED_OBSERVATIONS, batch)
        )
        new_rows = batch.join(processed, "id", "left_anti").dropDuplicates(["id"])
        updates = (
            partial(warehouse.append, PROCESSED_OBSERVATIONS, new_rows),
            partial(
                warehouse.merge,
                CURRENT_CONDITIONS,
                new_rows.withColumn("rows_seen", F.lit(1)),
                _get_latest_per_city,
            ),
        )
        run_concurrently(warehouse.spark, updates)

    timestamped = with_valid_at(observations).withColumnRenamed(
        "valid_at", "observed_at"
    )
    return commit_each_batch(
        timestamped, warehouse, CURRENT_CONDITIONS.name, upsert, PROCESSED_OBSERVATIONS
    )


def _merge_spells(spells: DataFrame) -> DataFrame:
    periods = spells.withColumnsRenamed(
        {"started_at": "first_at", "ended_at": "last_at"}
    )
    aggregates = F.sum("wet_moments").alias("wet_moments"), F.max(
        "peak_rainfall"
    ).alias("peak_rainfall")
    return merge_periods(periods, ["city"], SPELL_GAP, *aggregates).toDF(
        *RAIN_SPELLS.columns
    )


def rain_spells_writer(
    observations: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain each city's rain spells in ``RAIN_SPELLS``, including any ongoing spell.

    Each wet timestamp is merged in as a zero-length spell, so a late one can extend a spell or bridge two.
    Spells that ended more than a day before the batch's earliest date are not read.
    """

    def extend_spells(batch: DataFrame) -> None:
        if not (days := collect_days(WET_TIMESTAMPS, batch)):
            return
        processed = warehouse.read(WET_TIMESTAMPS, days).withColumn(
            "wet_moments", F.lit(0)
        )
        wet_timestamps = (
            batch.groupBy("city", "valid_at")
            .agg(F.max("max_rainfall").alias("peak_rainfall"))
            .join(processed, ["city", "valid_at"], "left")
            .fillna(1, ["wet_moments"])
        )
        lookback_start = (date.fromisoformat(min(days)) - DAY).isoformat()
        candidate_days = {
            day for day in warehouse.days(RAIN_SPELLS) if day >= lookback_start
        }
        with staged(wet_timestamps) as wet_timestamps:
            warehouse.append(
                WET_TIMESTAMPS, wet_timestamps.filter(F.col("wet_moments") == 1)
            )
            point_spells = wet_timestamps.withColumns(
                {"started_at": F.col("valid_at"), "ended_at": F.col("valid_at")}
            )
            spells = warehouse.read(RAIN_SPELLS, candidate_days).unionByName(
                point_spells.drop("valid_at")
            )
            warehouse.replace(RAIN_SPELLS, _merge_spells(spells), candidate_days)

    wet_rows = with_valid_at(observations.filter(F.col("max_rainfall") > 0)).select(
        "city", "valid_at", "max_rainfall"
    )
    return commit_each_batch(
        wet_rows, warehouse, RAIN_SPELLS.name, extend_spells, WET_TIMESTAMPS
    )
