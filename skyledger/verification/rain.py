"""Rain forecast verification against gauge readings. ``pairs`` is the output of ``forecast_pairs``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, MICROSECOND, floor_to
from skyledger.functions.measures import band, is_within_limits
from skyledger.ingest.gauges import GAUGE_KEY
from skyledger.ingest.locations import route_stations
from skyledger.operators.series import get_daily_vintages, get_gauge_series, drop_nulls
from skyledger.providers import SEPA
from skyledger.sources.scratch import materialise
from skyledger.verification.pairs import (
    error_aggregates,
    lead_band,
    get_probability_pairs,
    root_mean_square,
)


def compute_brier_scores(pairs: DataFrame) -> DataFrame:
    """Compute the Brier score per model and lead band, and its ``skill`` relative to a base-rate forecast."""
    outcome = F.col("wet").cast("double")
    base_rate = F.col("wet_share")
    error = F.col("rain_probability") / 100 - outcome
    return (
        get_probability_pairs(pairs)
        .groupBy("model", lead_band())
        .agg(
            F.count("*").alias("pairs"),
            F.avg(outcome).alias("wet_share"),
            F.avg(error * error).alias("brier"),
        )
        .withColumn("skill", 1 - F.try_divide("brier", base_rate * (1 - base_rate)))
    )


def build_reliability_table(pairs: DataFrame) -> DataFrame:
    """Compute the observed rain frequency per model and ten-point probability band. The top band includes 100."""
    probability_band = F.least(band(F.col("rain_probability"), 10), F.lit(90)).cast(
        "int"
    )
    return (
        get_probability_pairs(pairs)
        .groupBy("model", probability_band.alias("probability_band"))
        .agg(
            F.count("*").alias("pairs"),
            F.count_if("wet").alias("wet_pairs"),
            F.avg("rain_probability").alias("mean_probability"),
        )
        .withColumn("wet_percent", 100 * F.col("wet_pairs") / F.col("pairs"))
    )


def count_outcomes_by_probability(pairs: DataFrame) -> DataFrame:
    """Count ``pairs`` and ``wet_pairs`` per model and forecast probability."""
    return (
        get_probability_pairs(pairs)
        .groupBy("model", "rain_probability")
        .agg(F.count("*").alias("pairs"), F.count_if("wet").alias("wet_pairs"))
    )


def compute_roc_curves(pairs: DataFrame) -> DataFrame:
    """Compute hit and false-alarm rates at each forecast probability (inclusive threshold), and each model's ``auc``.

    Cumulative sums are computed within one-point bands and then across bands, which avoids a
    single-task sort even for a model with unrounded probabilities.
    """
    thresholds = materialise(count_outcomes_by_probability(pairs)).select(
        "model",
        F.col("rain_probability").alias("threshold"),
        F.floor("rain_probability").alias("band"),
        F.col("wet_pairs").alias("wet"),
        (F.col("pairs") - F.col("wet_pairs")).alias("dry"),
    )
    band_window = Window.partitionBy("model", "band").orderBy(F.desc("threshold"))
    thresholds = thresholds.withColumns(
        {
            f"{outcome}_in_band": F.sum(outcome).over(band_window)
            for outcome in ("wet", "dry")
        }
    )
    # For each dry pair, count the wet pairs with a higher probability; ties count as half.
    concordant_count = F.col("dry") * (F.col("wet_in_band") - F.col("wet") / 2)
    model_window = Window.partitionBy("model")

    def sum_higher_bands(outcome: str) -> Column:
        return (
            F.sum(outcome).over(model_window.orderBy(F.desc("band"))) - F.col(outcome)
        ).cast("double")

    bands = (
        thresholds.groupBy("model", "band")
        .agg(
            F.sum("wet").alias("wet"),
            F.sum("dry").alias("dry"),
            F.sum(concordant_count).alias("outranked"),
        )
        .withColumns(
            {
                f"{outcome}_above": sum_higher_bands(outcome)
                for outcome in ("wet", "dry")
            }
        )
        .withColumns(
            {
                f"all_{outcome}": F.sum(outcome).over(model_window).cast("double")
                for outcome in ("wet", "dry")
            }
        )
        .withColumn(
            "outranked",
            F.sum(F.col("outranked") + F.col("dry") * F.col("wet_above")).over(
                model_window
            ),
        )
        .drop("wet", "dry")
    )
    return thresholds.join(bands, ["model", "band"]).select(
        "model",
        "threshold",
        F.try_divide(F.col("wet_above") + F.col("wet_in_band"), "all_wet").alias(
            "hit_rate"
        ),
        F.try_divide(F.col("dry_above") + F.col("dry_in_band"), "all_dry").alias(
            "false_alarm_rate"
        ),
        F.try_divide("outranked", F.col("all_wet") * F.col("all_dry")).alias("auc"),
    )


def build_contingency_table(pairs: DataFrame) -> DataFrame:
    """Compute the rain/no-rain contingency table and threat score per city and model."""
    forecast = F.col("rain_volume") > 0
    observed = F.col("max_rainfall") > 0
    return (
        drop_nulls(pairs, "rain_volume", "max_rainfall")
        .groupBy("city", "model")
        .agg(
            F.count_if(forecast & observed).alias("hits"),
            F.count_if(~forecast & observed).alias("misses"),
            F.count_if(forecast & ~observed).alias("false_alarms"),
            F.count_if(~forecast & ~observed).alias("correct_dry"),
            F.try_divide(
                F.count_if(forecast & observed), F.count_if(forecast | observed)
            ).alias("threat_score"),
        )
    )


def compute_daily_gauge_totals(gauge_readings: DataFrame) -> DataFrame:
    """Compute the rainfall ``total`` for each gauge and day with a valid reading at every expected time.

    Readings are expected every 15 minutes (hourly for SEPA), after midnight and up to and including the next midnight.
    """
    reading_time = F.col("reading_time")
    is_hourly = F.col("provider") == SEPA
    is_aligned = reading_time == F.when(
        is_hourly, floor_to(reading_time, HOUR)
    ).otherwise(floor_to(reading_time, HOUR / 4))
    return (
        get_gauge_series(gauge_readings.filter(is_aligned))
        .groupBy(
            *GAUGE_KEY,
            (reading_time - F.lit(MICROSECOND)).cast("date").alias("valid_date"),
        )
        .agg(F.sum("rainfall").alias("total"), F.count("*").alias("marks"))
        .filter(F.col("marks") == F.when(is_hourly, 24).otherwise(96))
        .drop("marks")
    )


def compute_daily_rain_error(
    daily_forecast: DataFrame, gauge_readings: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute daily rain volume errors per model and lead day, against the mean of each city's complete gauge totals."""
    stations = route_stations(locations).select("city", *GAUGE_KEY).distinct()
    observed_totals = (
        compute_daily_gauge_totals(gauge_readings)
        .join(stations.hint("merge"), list(GAUGE_KEY))
        .groupBy("city", "valid_date")
        .agg(F.avg("total").alias("observed"))
    )
    return (
        get_daily_vintages(daily_forecast)
        .withColumn(
            "lead_days", F.datediff("valid_date", F.col("forecast_taken").cast("date"))
        )
        .filter((F.col("lead_days") >= 0) & is_within_limits("rain_volume"))
        .join(observed_totals.hint("merge"), ["city", "valid_date"])
        .withColumn("error", F.col("rain_volume") - F.col("observed"))
        .groupBy("model", "lead_days")
        .agg(*error_aggregates(), root_mean_square(F.col("error")).alias("rmse"))
    )
