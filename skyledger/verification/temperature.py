"""Temperature forecast verification metrics. ``pairs`` is the output of ``forecast_pairs``."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, split_timestamp, valid_at
from skyledger.functions.measures import (
    array_sum,
    null_if_out_of_range,
    is_within_limits,
    round_for_comparison,
)
from skyledger.operators.joins import join_as_of
from skyledger.operators.ranking import top_n_per_key
from skyledger.operators.series import get_daily_vintages, observation_series
from skyledger.verification.pairs import (
    CASE_KEY,
    error_aggregates,
    forecast_pairs,
    lead_band,
    root_mean_square,
    temperature_pairs,
)


def compute_error_by_lead(pairs: DataFrame) -> DataFrame:
    """Compute bias, mean absolute error and root mean squared error per model and lead hour."""
    rmse = root_mean_square(F.col("error")).alias("rmse")
    return (
        temperature_pairs(pairs)
        .groupBy("model", "lead_hours")
        .agg(*error_aggregates(), rmse)
    )


def estimate_error_quantiles(pairs: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the absolute error per model and lead band.

    The estimates use mergeable quantile sketches, with a rank error of at most about 0.01 percent.
    """
    quantiles = F.percentile_approx(F.abs("error"), [0.5, 0.9, 0.99])
    quantile_cols = (
        quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))
    )
    return (
        temperature_pairs(pairs)
        .groupBy("model", lead_band())
        .agg(F.count("*").alias("pairs"), *quantile_cols)
    )


def compute_error_confidence_intervals(pairs: DataFrame) -> DataFrame:
    """Compute each model's mean absolute error with a 95 percent confidence interval.

    Errors for the same city and day are correlated, so this uses a cluster-robust standard error with
    city-day blocks as the clusters. The sum of squares is expanded so it can be computed in a single pass.
    """
    size = F.col("size").cast("double")
    loss = F.col("loss")
    mae = F.sum(loss) / F.sum(size)
    sum_of_squares = (
        F.sum(loss * loss)
        - 2 * mae * F.sum(loss * size)
        + mae * mae * F.sum(size * size)
    )
    margin = 1.96 * F.sqrt(F.greatest(sum_of_squares, F.lit(0.0))) / F.sum(size)
    return (
        temperature_pairs(pairs)
        .groupBy("model", "city", "valid_date")
        .agg(F.count("*").alias("size"), F.sum(F.abs("error")).alias("loss"))
        .groupBy("model")
        .agg(
            F.sum("size").alias("pairs"),
            F.count("*").alias("blocks"),
            mae.alias("mae"),
            (mae - margin).alias("mae_low"),
            (mae + margin).alias("mae_high"),
        )
    )


def find_largest_errors(pairs: DataFrame, count: int = 20) -> DataFrame:
    """Return the ``count`` largest absolute errors per model and day, breaking ties by lowest ``forecast_id``."""
    abs_errors = temperature_pairs(pairs).withColumn(
        "miss", round_for_comparison(F.abs("error"))
    )
    _, valid_time = split_timestamp(F.col("valid_at"))
    return top_n_per_key(
        abs_errors,
        ["model", "valid_date"],
        [F.desc("miss"), "forecast_id"],
        count,
        "miss_rank",
    ).select(
        *("model", "valid_date", "miss_rank", "forecast_id", "city"),
        valid_time,
        *("forecast_taken", "forecast_temperature", "observed_temperature", "miss"),
    )


def compute_skill_over_persistence(
    pairs: DataFrame, observations: DataFrame, max_age: timedelta = 6 * HOUR
) -> DataFrame:
    """Compute skill per model and lead hour against a persistence baseline (the last observed temperature).

    ``skill`` is 1 for a perfect model and 0 for one that matches the baseline. Pairs whose city had no valid
    temperature within ``max_age`` before the forecast was taken are excluded from both MAEs.
    """
    baseline = (
        observation_series(observations)
        .filter(is_within_limits("temperature"))
        .select(
            "city",
            F.col("valid_at").alias("forecast_taken"),
            F.col("temperature").alias("baseline"),
        )
    )
    forecast_errors = temperature_pairs(pairs).select(
        "city", "forecast_taken", "model", "lead_hours", "observed_temperature", "error"
    )
    return (
        join_as_of(forecast_errors, baseline, ["city"], "forecast_taken", max_age)
        .groupBy("model", "lead_hours")
        .agg(
            F.count("*").alias("pairs"),
            F.avg(F.abs("error")).alias("model_mae"),
            F.avg(F.abs(F.col("baseline") - F.col("observed_temperature"))).alias(
                "baseline_mae"
            ),
        )
        .withColumn("skill", 1 - F.try_divide("model_mae", "baseline_mae"))
    )


def compute_ensemble_scores(pairs: DataFrame, min_members: int = 3) -> DataFrame:
    """Score the models as a single ensemble, per lead hour.

    ``crps`` is the continuous ranked probability score. A well-calibrated ensemble has a ``spread`` close to the
    ``rmse`` of its mean, and few observations ``outside`` the range of its members.
    """
    errors = F.col("errors")
    member_count = F.size("errors")
    # For sorted values, the sum of all pairwise differences reduces to a weighted sum.
    pairwise_diff_sum = array_sum(
        F.transform(errors, lambda error, i: error * (2 * i - member_count + 1))
    )
    return (
        temperature_pairs(pairs)
        .groupBy(*CASE_KEY, "lead_hours")
        .agg(
            F.sort_array(F.collect_list("error")).alias("errors"),
            F.avg("error").alias("mean_error"),
            F.avg(F.abs("error")).alias("mean_miss"),
            F.stddev_samp("forecast_temperature").alias("deviation"),
        )
        .filter(member_count >= min_members)
        .groupBy("lead_hours")
        .agg(
            F.count("*").alias("cases"),
            F.avg(
                F.col("mean_miss") - pairwise_diff_sum / (member_count * member_count)
            ).alias("crps"),
            F.avg("deviation").alias("spread"),
            root_mean_square(F.col("mean_error")).alias("rmse"),
            F.count_if((F.array_min(errors) > 0) | (F.array_max(errors) < 0)).alias(
                "outside"
            ),
        )
    )


def compute_daily_extremes_error(
    daily_forecast: DataFrame, observations: DataFrame, min_rows: int = 20
) -> DataFrame:
    """Compute daily ``min`` and ``max`` temperature forecast errors per model and lead day.

    Days with fewer than ``min_rows`` in-range observations are excluded, as their true extremes may be missing.
    """
    join_keys = ["city", "valid_date"]
    observed_extremes = (
        observation_series(observations, gather=join_keys)
        .filter(is_within_limits("temperature"))
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("rows"),
            F.min("temperature").alias("min"),
            F.max("temperature").alias("max"),
        )
        .filter(F.col("rows") >= min_rows)
    )
    error_cols = [
        (null_if_out_of_range(f"{measure}_temperature") - F.col(measure)).alias(measure)
        for measure in ("min", "max")
    ]
    return (
        get_daily_vintages(daily_forecast, gather=join_keys)
        .withColumn(
            "lead_days", F.datediff("valid_date", F.col("forecast_taken").cast("date"))
        )
        .filter(F.col("lead_days") >= 0)
        .join(observed_extremes.hint("merge"), join_keys)
        .unpivot(["model", "lead_days"], error_cols, "measure", "error")
        .filter(F.col("error").isNotNull())
        .groupBy("model", "lead_days", "measure")
        .agg(*error_aggregates())
    )


def build_scorecard(
    hourly_forecast: DataFrame, daily_forecast: DataFrame, observations: DataFrame
) -> DataFrame:
    """Summarise errors per ``measure``, model and ``lead_time`` (hours for ``hourly``, days for ``min``/``max``)."""
    # Forecasts after the latest observation have no match yet, so filter them out before the shuffle. Unlike a subquery,
    # a literal also lets the scan prune later daily files. The string cast handles years outside Python's datetime range.
    (latest_ts,) = observations.select(F.max(valid_at()).cast("string")).first()
    cutoff = F.lit(latest_ts).cast("timestamp_ntz")
    pairs = forecast_pairs(
        hourly_forecast.filter(valid_at() <= cutoff), observations, shuffle_once=True
    )
    hourly = compute_error_by_lead(pairs).withColumn("measure", F.lit("hourly"))
    daily = compute_daily_extremes_error(
        daily_forecast.filter(F.col("valid_date") <= cutoff.cast("date")), observations
    )
    hourly, daily = (
        scores.select(
            "measure",
            "model",
            F.col(lead_col).alias("lead_time"),
            "pairs",
            "bias",
            "mae",
        )
        for scores, lead_col in ((hourly, "lead_hours"), (daily, "lead_days"))
    )
    return hourly.unionByName(daily)
