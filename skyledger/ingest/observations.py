"""Build observation rows from weather station responses and rain gauge readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import split_timestamp
from skyledger.functions.parsing import is_finite, wall_clock
from skyledger.ingest.attempts import is_successful_attempt
from skyledger.ingest.bodies import (
    filter_valid_requests,
    decode_bodies,
    explode_records,
)
from skyledger.ingest.gauges import city_rain_stats
from skyledger.operators.columns import with_column_no_pushdown
from skyledger.providers import OBSERVATION


def _stored_columns() -> list[Column | str]:
    return [
        "run_ts",
        "city",
        *split_timestamp(F.col("moment")),
        "temperature",
        "wind_speed",
        "wind_direction",
    ]


def get_latest_observations(validated: DataFrame) -> DataFrame:
    """Return the last observation per run and city, by position in the response body rather than by timestamp."""
    valid_requests = filter_valid_requests(validated, OBSERVATION)
    records = explode_records(
        valid_requests, OBSERVATION, moment="moments", wind_direction="content.labels"
    )
    return records.select(*_stored_columns())


def build_observation_rows(validated: DataFrame, locations: DataFrame) -> DataFrame:
    """Left join the latest observations to city rainfall statistics, which are null if no gauge has valid data."""
    rain_stats = city_rain_stats(validated, locations).hint("merge")
    return get_latest_observations(validated).join(
        rain_stats, ["run_ts", "city"], "left"
    )


def extract_observations(responses: DataFrame) -> DataFrame:
    """Extract all valid records from successful observation responses, with their position as ``record_no``."""
    decoded = decode_bodies(
        responses.filter((F.col("feed") == OBSERVATION) & is_successful_attempt())
    )
    records = explode_records(
        decoded, OBSERVATION, time="content.times", wind_direction="content.labels"
    )
    has_valid_measures = is_finite(F.zeroifnull("temperature")) & is_finite(
        F.zeroifnull("wind_speed")
    )
    return (
        with_column_no_pushdown(records, "moment", wall_clock(F.col("time")))
        .filter(F.col("moment").isNotNull() & has_valid_measures)
        .select(*_stored_columns(), "record_no")
    )
