"""Reconcile planned requests with landed responses."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import timestamp_ntz_lit
from skyledger.ingest.attempts import is_successful_attempt
from skyledger.plans.requests import (
    credential_prefix,
    static_headers,
    plan_forecast_requests,
    plan_observation_requests,
)
from skyledger.schemas import REQUEST
from skyledger.session import get_shuffle_partitions


def _build_request_plan(locations: DataFrame, endpoints: DataFrame) -> DataFrame:
    forecasts = plan_forecast_requests(locations, endpoints)
    return forecasts.unionByName(
        plan_observation_requests(locations, endpoints), allowMissingColumns=True
    )


def check_request_coverage(
    responses: DataFrame, locations: DataFrame, endpoints: DataFrame
) -> DataFrame:
    """Classify each planned or landed request as ``answered``, ``failed``, ``missing`` or ``unplanned``.

    A run is checked against the plan of every city for which it landed a response. Planned and landed rows
    are unioned and aggregated in place of a full outer join.

    Each (run, city) pair fans out to the city's full plan, which skew detection cannot anticipate. The pairs are
    therefore salted by run, and each city's plan is replicated only to the salt values that city uses.
    """
    salt = F.pmod(
        F.xxhash64("run_ts"), F.lit(get_shuffle_partitions(responses.sparkSession))
    ).alias("salt")
    city_runs = responses.select("run_ts", "city").distinct().select("*", salt)
    plan = _build_request_plan(locations, endpoints).join(
        city_runs.select("city", "salt").distinct().hint("merge"), "city"
    )
    planned = city_runs.join(plan.hint("merge"), ["city", "salt"]).select(
        *REQUEST, F.lit(True).alias("planned")
    )
    landed = responses.select(
        *REQUEST, "attempt", is_successful_attempt().alias("answered")
    )
    outcome = (
        F.when(F.bool_or("planned").isNull(), "unplanned")
        .when(F.bool_or("answered").isNull(), "missing")
        .when(F.bool_or("answered"), "answered")
        .otherwise("failed")
    )
    return (
        planned.unionByName(landed, allowMissingColumns=True)
        .groupBy(*REQUEST)
        .agg(
            outcome.alias("outcome"),
            F.size(F.collect_set("attempt")).cast("bigint").alias("attempts"),
        )
    )


def find_overdue_requests(
    responses: DataFrame,
    locations: DataFrame,
    endpoints: DataFrame,
    since: datetime,
    until: datetime,
) -> DataFrame:
    """Return planned requests with no successful response from any run in ``[since, until)``, ready to retry.

    Each request appears once, with its URL, headers and last successful run (``last_answered``), if any. Unlike
    ``check_request_coverage``, this includes cities that no collector polled, and ignores a failure if another
    collector succeeded.
    """
    keys = ["city", "feed", "provider", "station_id"]
    endpoint_cols = ["url", "params", "credential_header"]
    planned = _build_request_plan(locations, endpoints).select(
        *keys, F.struct(*endpoint_cols).alias("address")
    )
    successful = responses.filter(
        is_successful_attempt() & (F.col("run_ts") < timestamp_ntz_lit(until))
    ).select(*keys, "run_ts")
    return (
        planned.unionByName(successful, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.max("address").alias("address"), F.max("run_ts").alias("last_answered"))
        .filter(
            F.col("address").isNotNull()
            & ~(F.col("last_answered") >= timestamp_ntz_lit(since)).eqNullSafe(True)
        )
        .select(
            *keys, "address.*", credential_prefix(), static_headers(), "last_answered"
        )
    )
