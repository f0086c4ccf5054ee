"""Observed weather: resampled series, daily summaries, rolling windows and rollups."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    SECOND,
    ceil_to,
    count_whole_units,
)
from skyledger.functions.measures import (
    band,
    null_if_out_of_range,
    is_within_limits,
    round_for_output,
)
from skyledger.functions.wind import parse_compass_point, sector
from skyledger.operators.columns import with_column_no_pushdown
from skyledger.operators.sequences import with_lag_lead
from skyledger.operators.series import observation_series, drop_nulls
from skyledger.schemas import Table, double_columns
from skyledger.sources.warehouse import Warehouse

DAILY_SUMMARY = Table(
    "daily_observation_summary",
    {"city": "string", "valid_date": "date", "observed": "bigint"}
    | double_columns(
        "min_temperature", "max_temperature", "mean_temperature", "peak_wind"
    )
    | {"wet_rows": "bigint", "prevailing_wind": "string"},
    day="valid_date",
    gather_days=True,
)

_MAX_SEQUENCE_SPAN = 10_000 * HOUR


def _valid_date() -> Column:
    return F.col("valid_at").cast("date").alias("valid_date")


def resample_hourly_temperatures(
    observations: DataFrame, max_gap: timedelta = 6 * HOUR
) -> DataFrame:
    """Resample temperatures to every whole hour between each city's first and last in-range reading.

    ``origin`` is ``observed``, ``interpolated`` (linearly, across gaps of up to ``max_gap``) or ``missing``.
    """
    valid_readings = observation_series(observations).filter(
        is_within_limits("temperature")
    )
    points = with_lag_lead(
        valid_readings.select("city", "valid_at", "temperature"),
        ["city"],
        "valid_at",
        ["temperature"],
        before=0,
    )
    hour = F.col("hour_start")
    start = F.col("valid_at")
    end = F.col("after_1.valid_at")
    range_start = ceil_to(start, HOUR)
    range_end = F.coalesce(end - F.lit(MICROSECOND), start)
    fraction = count_whole_units(SECOND, hour - start) / count_whole_units(
        SECOND, end - start
    )
    interpolated = (
        F.col("temperature")
        + (F.col("after_1.temperature") - F.col("temperature")) * fraction
    )
    is_observed = hour == start
    can_interpolate = end - start <= F.lit(max_gap)
    # An outlier date can create a gap of millions of hours, so generate them in chunks rather than in one array.
    chunk_starts = F.when(
        range_start <= range_end,
        F.sequence(range_start, range_end, F.lit(_MAX_SEQUENCE_SPAN)),
    )
    hours = F.sequence(
        "stretch",
        F.least(range_end, F.col("stretch") + F.lit(_MAX_SEQUENCE_SPAN - HOUR)),
        F.lit(HOUR),
    )
    return (
        points.withColumn("stretch", F.explode(chunk_starts))
        .withColumn("hour_start", F.explode(hours))
        .select(
            "city",
            "hour_start",
            F.when(is_observed, F.col("temperature"))
            .when(can_interpolate, round_for_output(interpolated))
            .alias("temperature"),
            F.when(is_observed, "observed")
            .when(can_interpolate, "interpolated")
            .otherwise("missing")
            .alias("origin"),
        )
    )


def compute_daily_summary(observations: DataFrame) -> DataFrame:
    """Aggregate in-range values per city and day. Ties for prevailing wind are broken alphabetically."""
    temperature = null_if_out_of_range("temperature")
    return (
        observation_series(observations)
        .groupBy("city", _valid_date())
        .agg(
            F.count("*").alias("observed"),
            F.min(temperature).alias("min_temperature"),
            F.max(temperature).alias("max_temperature"),
            round_for_output(F.avg(temperature)).alias("mean_temperature"),
            F.max(null_if_out_of_range("wind_speed")).alias("peak_wind"),
            F.count_if(F.col("max_rainfall") > 0).alias("wet_rows"),
            F.mode(
                parse_compass_point(F.col("wind_direction")), deterministic=True
            ).alias("prevailing_wind"),
        )
    )


def store_daily_summary(warehouse: Warehouse, observations: DataFrame) -> None:
    """Overwrite the summaries for the days in ``observations``. Summaries of expired days are preserved."""
    with warehouse.transaction():
        warehouse.replace_days(DAILY_SUMMARY, compute_daily_summary(observations))


def compute_rolling_conditions(observations: DataFrame) -> DataFrame:
    """Compute temperature and rainfall aggregates over the 24 hours ending at each observation.

    The window covers the current day up to the observation, plus the previous day after the same time.
    Each row is copied into the next day's partition, where two running aggregates cover the two parts.
    Unlike a sliding frame, this reads each row twice regardless of how dense the series is, and each
    window partition covers only one city and day.
    """
    is_copy = F.col("is_echo")
    temperature = null_if_out_of_range("temperature")
    rainfall = F.col("max_rainfall")
    day_window = Window.partitionBy("city", "day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    today_window = day_window.orderBy("observed_at")
    yesterday_window = day_window.orderBy(F.desc("observed_at"), "is_echo")

    def compute_partials(agg_fn, value: Column) -> list[Column]:
        return [
            agg_fn(F.when(~is_copy, value)).over(today_window),
            agg_fn(F.when(is_copy, value)).over(yesterday_window),
        ]

    def sum_partials(agg_fn, value: Column) -> Column:
        return sum(F.zeroifnull(part) for part in compute_partials(agg_fn, value))

    return (
        observation_series(observations)
        .withColumn("is_echo", F.explode(F.lit([False, True])))
        .withColumn("observed_at", F.col("valid_at") + F.lit(DAY) * is_copy.cast("int"))
        .withColumn("day", F.col("observed_at").cast("date"))
        .select(
            "city",
            "observed_at",
            "is_echo",
            sum_partials(F.count, F.lit(1)).alias("observed"),
            sum_partials(F.count_if, rainfall > 0).alias("wet_rows"),
            round_for_output(
                F.try_divide(
                    sum_partials(F.sum, temperature), sum_partials(F.count, temperature)
                )
            ).alias("mean_temperature"),
            F.least(*compute_partials(F.min, temperature)).alias("min_temperature"),
            F.greatest(*compute_partials(F.max, temperature)).alias("max_temperature"),
            F.greatest(*compute_partials(F.max, rainfall)).alias("peak_rainfall"),
        )
        .filter(~is_copy)
        .drop("is_echo")
    )


def compute_wind_rose(observations: DataFrame) -> DataFrame:
    """Compute each city's observation count and share by compass ``sector`` (or ``CALM``) and 5 m/s ``speed_band``."""
    winds = observation_series(observations).filter(is_within_limits("wind_speed"))
    winds = drop_nulls(
        with_column_no_pushdown(winds, "sector", sector(F.col("wind_direction"))),
        "sector",
    )
    return (
        winds.groupBy(
            "city", "sector", band(F.col("wind_speed"), 5).alias("speed_band")
        )
        .agg(F.count("*").alias("observed"))
        .withColumn(
            "share",
            F.col("observed") / F.sum("observed").over(Window.partitionBy("city")),
        )
    )


def compute_country_rollup(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate observations per country and day, per country, per day and overall, labelled by ``grain``.

    Rows are pre-aggregated by city and day to reduce the input to the join and the cube's fourfold expansion.
    """
    temperature = null_if_out_of_range("temperature")
    city_days = (
        observation_series(observations)
        .groupBy("city", _valid_date())
        .agg(
            F.count("*").alias("rows"),
            F.sum(temperature).alias("degrees"),
            F.count(temperature).alias("temperatures"),
            F.count_if(F.col("max_rainfall") > 0).alias("wet"),
            F.count("max_rainfall").alias("gauged"),
        )
    )
    grain = F.get(
        F.lit(["country_day", "country", "day", "all"]), F.grouping_id().cast("int")
    )
    # A cube over empty input has no grand total, so add a placeholder row that does not affect the aggregates.
    placeholder_row = observations.sparkSession.range(1).toDF("rows")
    return (
        city_days.join(locations.select("city", "country"), "city", "left")
        .unionByName(placeholder_row, allowMissingColumns=True)
        .cube("country", "valid_date")
        .agg(
            grain.alias("grain"),
            F.count_distinct("city").alias("cities"),
            F.sum("rows").alias("observed"),
            F.try_divide(F.sum("degrees"), F.sum("temperatures")).alias(
                "mean_temperature"
            ),
            F.try_divide(F.sum("wet"), F.sum("gauged")).alias("wet_share"),
        )
        .filter((F.col("observed") > 0) | (F.col("grain") == "all"))
        .select(
            "grain",
            "country",
            "valid_date",
            "cities",
            "observed",
            "mean_temperature",
            "wet_share",
        )
    )
