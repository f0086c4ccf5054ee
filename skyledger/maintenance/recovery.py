"""Backfill observations missed during an outage from later response bodies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.ingest.observations import extract_observations
from skyledger.operators.ranking import deduplicate_by_max
from skyledger.schemas import OBSERVATIONS
from skyledger.sources.scratch import staged
from skyledger.sources.warehouse import Warehouse, collect_days

_KEY = ["city", "valid_date", "valid_time"]


def recover_observations(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Insert observations whose city and time are missing from the table, and return the inserted rows.

    The latest run's version of a record is used. Rainfall stays null, since no gauges were read for it.
    """
    latest_observations = deduplicate_by_max(
        extract_observations(responses), _KEY, "run_ts", "record_no"
    )
    with warehouse.transaction(), staged(latest_observations) as candidates:
        days = collect_days(OBSERVATIONS, candidates)
        previous_max_id = warehouse.highest_id(OBSERVATIONS)
        existing_keys = warehouse.read(OBSERVATIONS, days).select(*_KEY).distinct()
        warehouse.insert(
            OBSERVATIONS,
            candidates.join(existing_keys.hint("merge"), _KEY, "left_anti"),
        )
    return warehouse.read(OBSERVATIONS, days).filter(F.col("id") > previous_max_id)
