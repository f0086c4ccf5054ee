"""Data quality, coverage and freshness checks for the weather tables."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import DAY, HOUR, timestamp_ntz_lit, count_whole_units
from skyledger.functions.measures import is_within_limits
from skyledger.operators.series import drop_nulls
from skyledger.providers import MODELS
from skyledger.schemas import Table


def _profile_column(table: Table, col_name: str) -> Column:
    return F.struct(
        F.lit(table.name).alias("table_name"),
        F.lit(col_name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(F.col(col_name).isNull()).alias("null_count"),
        F.count_if(~is_within_limits(col_name)).alias("out_of_range"),
        F.min(col_name).alias("lowest"),
        F.max(col_name).alias("highest"),
    )


def build_quality_report(dfs_by_table: Mapping[Table, DataFrame]) -> DataFrame:
    """Report the null count, out-of-range count, min and max of each numeric measure, scanning each table once."""
    reports = []
    for table, df in dfs_by_table.items():
        profiles = [
            _profile_column(table, name)
            for name, data_type in table.values.items()
            if data_type == "double"
        ]
        reports.append(
            df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
        )
    return reduce(DataFrame.unionByName, reports)


def estimate_forecast_coverage(hourly_forecast: DataFrame) -> DataFrame:
    """Estimate forecast coverage per model and vintage date, with a total per model (null ``taken_date``).

    ``cities`` and ``targets`` (city-hours) are HyperLogLog estimates with a standard error under 1 percent.
    The totals are unions of the daily sketches, so the table is scanned only once.
    """
    target_cols = ["city", "valid_date", "valid_time"]
    keys = ["model", "taken_date"]
    hashes = {"cities": F.xxhash64("city"), "targets": F.xxhash64(*target_cols)}
    return (
        drop_nulls(hourly_forecast, "model", "forecast_taken", *target_cols)
        .groupBy("model", F.col("forecast_taken").cast("date").alias("taken_date"))
        .agg(
            F.count("*").alias("rows"),
            *(F.hll_sketch_agg(expr, 14).alias(name) for name, expr in hashes.items()),
        )
        .groupingSets([keys, keys[:1]], *keys)
        .agg(
            F.sum("rows").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in hashes
            ),
        )
    )


def check_forecast_freshness(
    dfs_by_table: Mapping[Table, DataFrame],
    locations: DataFrame,
    as_of: datetime,
    max_age: timedelta = DAY,
) -> DataFrame:
    """Return the latest vintage up to ``as_of`` and its age for each configured city, forecast table and model.

    ``stale`` is true if the vintage is missing or older than ``max_age``. The expected combinations are unioned
    in before aggregating, so a model with no forecasts for a city is still reported.
    """
    expected = (
        locations.select("city", F.lit(True).alias("is_expected"))
        .withColumn(
            "table_name", F.explode(F.lit([table.name for table in dfs_by_table]))
        )
        .withColumn("model", F.explode(F.lit(list(MODELS))))
    )
    is_available = F.col("forecast_taken") <= timestamp_ntz_lit(as_of)
    vintages = (
        df.filter(is_available).select(
            "city", F.lit(table.name).alias("table_name"), "model", "forecast_taken"
        )
        for table, df in dfs_by_table.items()
    )
    age = timestamp_ntz_lit(as_of) - F.col("newest_taken")
    return (
        expected.unionByName(
            reduce(DataFrame.union, vintages), allowMissingColumns=True
        )
        .groupBy("city", "table_name", "model")
        .agg(
            F.max("forecast_taken").alias("newest_taken"),
            F.bool_or("is_expected").alias("is_expected"),
        )
        .filter("is_expected")
        .drop("is_expected")
        .withColumns(
            {
                "age_hours": count_whole_units(HOUR, age),
                "stale": age.isNull() | (age > F.lit(max_age)),
            }
        )
    )
