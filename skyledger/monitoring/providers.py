"""Provider reliability and latency metrics. All metrics count redelivered attempts only once."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, SECOND, floor_to
from skyledger.ingest.attempts import (
    distinct_attempts,
    is_successful_attempt,
    is_forecast,
)
from skyledger.operators.sequences import find_streaks
from skyledger.providers import MAX_FORECAST_ATTEMPTS
from skyledger.schemas import REQUEST

RUN_BUCKET_SIZE = SECOND
"""Collectors all start within seconds of each other, so buckets must be this small to split a shared city's runs."""

_MILLISECOND = timedelta(milliseconds=1)


def _run_hour() -> Column:
    return floor_to(F.col("run_ts"), HOUR).alias("run_hour")


def compute_provider_reliability(responses: DataFrame) -> DataFrame:
    """Requests, answers, first-try answers, throttling and transport errors per hour, feed and provider."""
    status = F.col("status")
    request_metrics = {
        "answered": F.max(is_successful_attempt().cast("int")),
        "first_try": F.count_if((status == 200) & (F.col("attempt") == 1)),
        "attempts": F.count("*"),
        "throttled": F.count_if(status == 429),
        "transport_errors": F.count_if(status.isNull()),
    }
    return (
        distinct_attempts(responses, "status")
        .groupBy(*REQUEST)
        .agg(*(expr.alias(name) for name, expr in request_metrics.items()))
        .groupBy(_run_hour(), "feed", "provider")
        .agg(
            F.count("*").alias("requests"),
            *(F.sum(name).alias(name) for name in request_metrics),
        )
        .withColumn("success_rate", F.col("answered") / F.col("requests"))
    )


def detect_provider_outages(responses: DataFrame, min_runs: int = 2) -> DataFrame:
    """Find streaks of failed runs for each city's feed or gauge, and the run in which it recovered."""
    source_keys = ["city", "feed", "provider", "station_id"]
    requests = responses.groupBy(*REQUEST).agg(
        F.bool_or(is_successful_attempt()).alias("answered")
    )
    return (
        find_streaks(requests, source_keys, "run_ts", "answered", RUN_BUCKET_SIZE)
        .filter(~F.col("answered") & (F.col("length") >= min_runs))
        .select(
            *source_keys,
            F.col("first_at").alias("first_run"),
            F.col("last_at").alias("last_run"),
            F.col("length").alias("failed_runs"),
            F.col("next_at").alias("recovered_at"),
        )
    )


def audit_run_times(
    responses: DataFrame,
    limit: timedelta = 300 * SECOND,
    retry_delay: timedelta = 10 * SECOND,
) -> DataFrame:
    """Check each run's duration against ``limit`` and count the forecast requests that exhausted their retries.

    A collector makes attempts sequentially and waits for ``retry_delay`` after every failed forecast attempt.
    """
    has_delay = is_forecast() & ~F.col("status").eqNullSafe(200)
    total_ms = F.zeroifnull("elapsed_ms").cast("bigint") + F.when(
        has_delay, retry_delay // _MILLISECOND
    ).otherwise(0)
    reached_max_attempts = F.bool_or(
        is_forecast() & (F.col("attempt") == MAX_FORECAST_ATTEMPTS)
    )
    return (
        distinct_attempts(responses, "status", "elapsed_ms")
        .groupBy(*REQUEST)
        .agg(
            F.count("*").alias("attempts"),
            F.sum(total_ms).alias("spent_ms"),
            (reached_max_attempts & ~F.bool_or(is_successful_attempt())).alias(
                "exhausted"
            ),
        )
        .groupBy("run_ts")
        .agg(
            F.count_distinct("city").alias("cities"),
            F.count("*").alias("requests"),
            F.sum("attempts").alias("attempts"),
            F.sum("spent_ms").alias("spent_ms"),
            (F.sum("spent_ms") > limit // _MILLISECOND).alias("over_limit"),
            F.count_if("exhausted").alias("exhausted"),
        )
    )


def estimate_latency_percentiles(responses: DataFrame) -> DataFrame:
    """Estimate latency percentiles per feed, provider and hour, and across all hours (null ``run_hour``).

    The percentiles come from mergeable quantile sketches with a rank error of at most about 0.01 percent.
    """
    percentiles = F.percentile_approx(
        F.col("elapsed_ms").cast("double"), [0.5, 0.95, 0.99]
    )
    keys = ["feed", "provider", "run_hour"]
    return (
        distinct_attempts(
            responses.filter(F.col("elapsed_ms").isNotNull()), "elapsed_ms"
        )
        .select("*", _run_hour())
        .groupingSets([keys, keys[:2]], *keys)
        .agg(
            F.count("*").alias("attempts"),
            F.max("elapsed_ms").alias("slowest_ms"),
            *(
                percentiles[i].alias(name)
                for i, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))
            ),
        )
    )
