"""Streaming forecast scores and change alerts.

A late row can supersede an earlier one and retract a result, which Spark's append-only stream joins
cannot express. Instead, each batch is appended to a narrow log partitioned by valid date, and results
for the affected cities and days are recomputed from that log. Superseded rows are removed from each
batch, and from the log whenever it is compacted.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.operators.joins import BROADCAST_ROWS
from skyledger.operators.ranking import deduplicate_by_max
from skyledger.operators.series import drop_nulls
from skyledger.reports.vintages import change_alerts
from skyledger.schemas import Table, double_columns
from skyledger.sources.scratch import staged
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.sink import APPENDS_PER_DAY, commit_each_batch
from skyledger.verification.pairs import forecast_pairs, temperature_pairs

_CITY_DAY = ["city", "valid_date"]
_TARGET = {"city": "string", "model": "string", "valid_date": "date"}
_VINTAGE = {"forecast_taken": "timestamp_ntz"}
# Sub-partitions of each day in the log. The names are short because every row carries one during the write sort.
_FORECAST, _OBSERVED = "f", "o"

TEMPERATURE_LOG = Table(
    "temperature_log",
    _TARGET
    | _VINTAGE
    | {"valid_time": "string", "id": "bigint", "temperature": "double"},
    day="valid_date",
    part=f"if(model is null, '{_OBSERVED}', '{_FORECAST}')",
)
"""Forecast and observed temperatures; observations have a null model. Partition names show which kinds a day has."""
FORECAST_SCORES = Table(
    "forecast_scores",
    _TARGET | {"pairs": "bigint"} | double_columns("mae", "worst_miss"),
    day="valid_date",
    gather_days=True,
)
MAXIMUM_LOG = Table(
    "maximum_log",
    _TARGET | _VINTAGE | {"id": "bigint", "max_temperature": "double"},
    day="valid_date",
)
CHANGE_ALERTS = Table(
    "change_alerts",
    _TARGET
    | _VINTAGE
    | {
        "max_temperature": "double",
        "previous_taken": "timestamp_ntz",
        "previous_max": "double",
    },
    day="valid_date",
    gather_days=True,
)


def _filter_by_city_hash(entries: DataFrame, affected_keys: DataFrame) -> DataFrame:
    """Filter log entries to the affected cities, plus any others in the same hash buckets.

    The bucket count is bounded, so the buckets can always be broadcast and the filter does not shuffle the log.
    """
    bucket = F.pmod(F.hash("city"), F.lit(BROADCAST_ROWS))
    buckets = F.broadcast(affected_keys.select(bucket.alias("bucket")).distinct())
    return entries.join(buckets, bucket == F.col("bucket"), "left_semi")


def _get_partition_days(partitions: Iterable[str]) -> set[str]:
    return {partition.partition(".")[0] for partition in partitions}


def _derive_per_city_day(
    stream: DataFrame,
    warehouse: Warehouse,
    log: Table,
    result_table: Table,
    derive: Callable[[DataFrame], DataFrame],
    required_parts: Sequence[str] = (),
) -> DataStreamWriter:
    """Build a writer that appends each batch to ``log`` and recomputes results for the affected cities and days.

    A day missing any of the log's ``required_parts`` yields no results, so it is skipped unless it has stored ones.
    """
    key = [name for name in log.columns if name in (*_TARGET, *_VINTAGE, "valid_time")]
    daily_key = [*_TARGET, *_VINTAGE] if "valid_time" in key else ()

    def deduplicate(entries: DataFrame) -> DataFrame:
        return deduplicate_by_max(entries, key, "id", gather=daily_key)

    def update(batch: DataFrame) -> None:
        snapshot = warehouse.snapshot(log)
        partitions = warehouse.append(log, deduplicate(batch))
        days = _get_partition_days(partitions)
        for part in required_parts:
            days &= _get_partition_days(
                warehouse.partitions(log, [part])
            ) | warehouse.days(result_table)
        # Read the new rows from the log, which allows partition and column pruning, rather than rescan the whole batch.
        new_entries = warehouse.read_since(log, snapshot, days)
        warehouse.consolidate(log, partitions, APPENDS_PER_DAY, deduplicate)
        if not days and warehouse.exists(result_table):
            return
        with staged(new_entries.select(*_CITY_DAY).distinct()) as affected_keys:
            recomputed = derive(
                _filter_by_city_hash(warehouse.read(log, days), affected_keys)
            ).join(affected_keys, _CITY_DAY, "left_semi")
            unchanged = warehouse.read(result_table, days).join(
                affected_keys, _CITY_DAY, "left_anti"
            )
            warehouse.replace(result_table, recomputed.unionByName(unchanged), days)

    return commit_each_batch(
        drop_nulls(stream, *_CITY_DAY).select(*log.columns),
        warehouse,
        result_table.name,
        update,
    )


def _compute_daily_scores(log: DataFrame) -> DataFrame:
    observed = log.filter(F.col("model").isNull()).drop("model", "forecast_taken")
    pairs = temperature_pairs(forecast_pairs(log, observed, shuffle_once=True))
    return pairs.groupBy(*_TARGET).agg(
        F.count("*").alias("pairs"),
        F.avg(F.abs("error")).alias("mae"),
        F.max(F.abs("error")).alias("worst_miss"),
    )


def forecast_scores_writer(
    hourly_forecast: DataFrame, observations: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain temperature errors per model, city and day in ``FORECAST_SCORES``. Either input may arrive first."""
    forecasts = drop_nulls(hourly_forecast, "model").select(*TEMPERATURE_LOG.columns)
    observed = observations.select(
        "city", "valid_date", "valid_time", "id", "temperature"
    )
    combined = forecasts.unionByName(observed, allowMissingColumns=True)
    required_parts = _FORECAST, _OBSERVED
    return _derive_per_city_day(
        combined,
        warehouse,
        TEMPERATURE_LOG,
        FORECAST_SCORES,
        _compute_daily_scores,
        required_parts,
    )


def change_alerts_writer(
    daily_forecast: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain the output of ``change_alerts`` in ``CHANGE_ALERTS``. A late vintage may add or retract alerts."""
    return _derive_per_city_day(
        daily_forecast, warehouse, MAXIMUM_LOG, CHANGE_ALERTS, change_alerts
    )
