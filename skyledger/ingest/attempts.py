"""Resolve HTTP retries by finding the first successful attempt, if any, for each request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.providers import MAX_FORECAST_ATTEMPTS, FORECAST_FEEDS
from skyledger.schemas import REQUEST


def is_forecast() -> Column:
    """Check whether a row belongs to one of the two forecast feeds, which collectors retry."""
    return F.col("feed").isin(*FORECAST_FEEDS)


def is_successful_attempt() -> Column:
    """Check whether an attempt returned status 200 within its feed's retry limit. Never null."""
    attempt = F.col("attempt")
    return F.col("status").eqNullSafe(200) & (
        (attempt <= 1) | is_forecast() & (attempt <= MAX_FORECAST_ATTEMPTS)
    )


def first_successful_value(value: Column | str) -> Column:
    """Aggregate to the value from a request's first successful attempt, even if it is null or invalid."""
    return F.min_by(value, F.when(is_successful_attempt(), F.col("attempt")))


def distinct_attempts(responses: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate redelivered attempts, returning the request key, ``attempt`` and the given columns."""
    return responses.select(*REQUEST, "attempt", *columns).distinct()


def successful_responses(responses: DataFrame) -> DataFrame:
    """Return one row per successful request, with the ``attempt`` and ``body`` of its first successful attempt."""
    return (
        responses.filter(is_successful_attempt())
        .groupBy(*REQUEST)
        .agg(
            F.min("attempt").alias("attempt"), F.min_by("body", "attempt").alias("body")
        )
    )
