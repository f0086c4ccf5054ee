"""The hourly job: load responses, apply retention, then overwrite yesterday's daily rain."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import DAY, timestamp_ntz_lit
from skyledger.ingest.loader import (
    LEDGERS,
    load_responses,
    store_requests,
    unseen_requests,
    validated_once,
)
from skyledger.maintenance.daily_rain import (
    OVERWRITE_HOUR,
    overwrite_daily_rain,
    replay_overwrites,
)
from skyledger.maintenance.retention import apply_retention
from skyledger.schemas import HOURLY_FORECAST
from skyledger.sources.warehouse import Warehouse


def _compact_ledgers(warehouse: Warehouse, as_of: datetime) -> None:
    """Compact ledger partitions before yesterday, which get few new writes. Their hourly files never expire."""
    yesterday = (as_of.date() - DAY).isoformat()
    for ledger in LEDGERS:
        warehouse.consolidate(
            ledger, {day for day in warehouse.days(ledger) if day < yesterday}
        )


def run_collection(
    warehouse: Warehouse,
    responses: DataFrame,
    locations: DataFrame,
    as_of: datetime,
    overwrite_rain: bool = True,
) -> None:
    """Load new responses, delete expired rows and, in hour 01, overwrite yesterday's daily rain.

    All three steps commit atomically, so a failed run leaves the tables unchanged, and reruns are
    idempotent. ``overwrite_rain=False`` keeps the providers' own daily volumes.
    """
    with warehouse.transaction():
        load_responses(warehouse, responses, locations)
        apply_retention(warehouse, as_of)
        if overwrite_rain:
            overwrite_daily_rain(warehouse, warehouse.read(HOURLY_FORECAST), as_of)
        _compact_ledgers(warehouse, as_of)


def _get_daily_closing_runs(warehouse: Warehouse, since: datetime) -> list[datetime]:
    """Return the timestamp of each day's last run in hour 01, among recorded runs at or after ``since``."""
    start_date = since.date().isoformat()
    run_dfs = [
        warehouse.read(
            ledger, {day for day in warehouse.days(ledger) if day >= start_date}
        ).select("run_ts")
        for ledger in LEDGERS
    ]
    closing_runs = (
        reduce(DataFrame.union, run_dfs)
        .filter(
            (F.hour("run_ts") == OVERWRITE_HOUR)
            & (F.col("run_ts") >= timestamp_ntz_lit(since))
        )
        .groupBy(F.col("run_ts").cast("date"))
        .agg(F.max("run_ts"))
    )
    return [run_ts for _, run_ts in closing_runs.collect()]


def catch_up(
    warehouse: Warehouse,
    responses: DataFrame,
    locations: DataFrame,
    overwrite_rain: bool = True,
) -> None:
    """Backfill missed runs, leaving the tables as if each run had been processed on schedule.

    The runs are not replayed individually. The retention cutoff is monotonic, so the last run's deletes
    include all earlier ones, and a day's last rain overwrite supersedes the others. A single pass therefore
    handles any number of runs.
    """
    with warehouse.transaction(), validated_once(
        unseen_requests(warehouse, responses)
    ) as validated_df:
        store_requests(warehouse, validated_df, locations)
        first_run, last_run = validated_df.agg(F.min("run_ts"), F.max("run_ts")).first()
        if first_run is None:
            return
        if overwrite_rain:
            replay_overwrites(warehouse, _get_daily_closing_runs(warehouse, first_run))
        apply_retention(warehouse, last_run)
