"""Post-process temperature forecasts: bias correction, model blending and prediction intervals.

The ``fit`` functions take ``temperature_pairs`` and store their parameters as warehouse tables. The others read
those tables and apply them to any DataFrame with ``city``, ``model``, ``forecast_taken``, ``valid_at`` and
``forecast_temperature``. Fitting and inference only need a few aggregations and joins, so the number of
local parameters can scale with the number of cities.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.measures import round_for_output
from skyledger.operators.joins import broadcast_if_small
from skyledger.schemas import Table, double_columns
from skyledger.sources.scratch import staged
from skyledger.sources.warehouse import Warehouse
from skyledger.verification.pairs import CASE_KEY, lead_band

HOURLY_BIAS = Table(
    "hourly_bias", {"model": "string", "hour": "int", "hourly_bias": "double"}
)
LOCAL_BIAS = Table(
    "local_bias", {"city": "string", "model": "string", "local_bias": "double"}
)
ERROR_SPREAD = Table(
    "error_spread",
    {"model": "string", "lead_band": "int"} | double_columns("variance", "low", "high"),
)
"""Residual error statistics after bias correction. A null key marks a rollup over all lead bands or all models."""

_CLIP_DEGREES = 6.0
"""Errors are clipped to this magnitude because larger ones are mostly sensor spikes."""
_PRIOR_PAIRS = 20
"""Pseudo-count of zero-error pairs used to shrink bias estimates towards zero."""
_MIN_SPREAD_PAIRS = 50
_MIN_VARIANCE = 0.01
_DEFAULT_SPREAD = {"variance": 4.0, "low": -2.5, "high": 2.5}


def _clip_error(error: Column) -> Column:
    return F.greatest(F.least(error, F.lit(_CLIP_DEGREES)), F.lit(-_CLIP_DEGREES))


def _with_hourly_bias(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    bias_df = broadcast_if_small(warehouse.read(HOURLY_BIAS))
    joined_df = df.withColumn("hour", F.hour("valid_at")).join(
        bias_df, ["model", "hour"], "left"
    )
    return joined_df.fillna(0.0, ["hourly_bias"])


def _aggregate_residuals(
    warehouse: Warehouse, pairs: DataFrame, *extra_keys: Column
) -> DataFrame:
    """Count and sum the clipped residuals after hourly bias correction, by city, model and ``extra_keys``."""
    return (
        _with_hourly_bias(warehouse, pairs)
        .groupBy("city", "model", *extra_keys)
        .agg(
            F.count("*").alias("size"),
            F.sum(_clip_error(F.col("error") - F.col("hourly_bias"))).alias("total"),
        )
    )


def fit_bias(warehouse: Warehouse, pairs: DataFrame) -> None:
    """Fit each model's bias by hour of day, then its residual bias by city."""
    hourly_bias = F.sum(_clip_error(F.col("error"))) / (F.count("*") + _PRIOR_PAIRS)
    hourly_df = pairs.groupBy("model", F.hour("valid_at").alias("hour")).agg(
        hourly_bias.alias("hourly_bias")
    )
    with warehouse.transaction():
        warehouse.replace(HOURLY_BIAS, hourly_df)
        local_bias = F.col("total") / (F.col("size") + _PRIOR_PAIRS)
        warehouse.replace(
            LOCAL_BIAS,
            _aggregate_residuals(warehouse, pairs).withColumn("local_bias", local_bias),
        )


def fit_bias_and_spread(
    warehouse: Warehouse, pairs: DataFrame, coverage: float = 0.8
) -> None:
    """Fit the biases, then the residual variance and central ``coverage`` interval by model and lead band.

    Residuals use a leave-one-day-out estimate of the city bias, because in-sample residuals would
    underestimate the error on new data.
    """
    day = F.col("valid_at").cast("date").alias("day")

    def sum_over_other_days(col_name: str) -> Column:
        return F.sum(col_name).over(Window.partitionBy("city", "model")) - F.col(
            col_name
        )

    residual = F.col("error") - F.col("hourly_bias") - F.col("local_bias")
    # Rounding to 0.01 degrees keeps cardinality low, so the exact percentile is cheap and deterministic.
    quantiles = F.percentile(
        F.rint(residual * 100) / 100, [(1 - coverage) / 2, (1 + coverage) / 2]
    )
    variance = F.greatest(F.avg(_clip_error(residual) ** 2), F.lit(_MIN_VARIANCE))
    with warehouse.transaction():
        fit_bias(warehouse, pairs)
        held_out_bias = sum_over_other_days("total") / (
            sum_over_other_days("size") + _PRIOR_PAIRS
        )
        with staged(
            _aggregate_residuals(warehouse, pairs, day).withColumn(
                "local_bias", held_out_bias
            )
        ) as bias_df:
            spread_df = (
                _with_hourly_bias(warehouse, pairs)
                .select("*", day, lead_band())
                .join(bias_df, ["city", "model", "day"])
                .rollup("model", "lead_band")
                .agg(variance, quantiles[0], quantiles[1], F.count("*"))
                .toDF(*ERROR_SPREAD.columns, "pairs")
            )
            warehouse.replace(
                ERROR_SPREAD, spread_df.filter(F.col("pairs") >= _MIN_SPREAD_PAIRS)
            )


def correct_bias(warehouse: Warehouse, forecasts: DataFrame) -> DataFrame:
    """Add ``corrected_temperature``. Cities not seen in training get only the model's hourly correction."""
    corrected = (
        F.col("forecast_temperature")
        - F.col("hourly_bias")
        - F.zeroifnull("local_bias")
    )
    return (
        _with_hourly_bias(warehouse, forecasts)
        .join(warehouse.read(LOCAL_BIAS), ["city", "model"], "left")
        .select(*forecasts.columns, corrected.alias("corrected_temperature"))
    )


def _with_spread(warehouse: Warehouse, forecasts: DataFrame) -> DataFrame:
    """Add the most specific ``spread`` available: per model and lead band, per model, global, or the default."""
    spread_df = broadcast_if_small(warehouse.read(ERROR_SPREAD))
    global_spread = (
        warehouse.read(ERROR_SPREAD).filter(F.col("model").isNull()).first()
        or _DEFAULT_SPREAD
    )
    spread = F.struct(*_DEFAULT_SPREAD)
    by_lead_df = spread_df.select("model", "lead_band", spread.alias("by_lead"))
    by_model_df = spread_df.filter(F.col("lead_band").isNull()).select(
        "model", spread.alias("by_model")
    )
    fallback = F.struct(
        *(F.lit(global_spread[name]).alias(name) for name in _DEFAULT_SPREAD)
    )
    return (
        forecasts.select("*", lead_band())
        .join(by_lead_df, ["model", "lead_band"], "left")
        .join(by_model_df, "model", "left")
        .select(
            *forecasts.columns,
            F.coalesce("by_lead", "by_model", fallback).alias("spread"),
        )
    )


def predict_intervals(warehouse: Warehouse, forecasts: DataFrame) -> DataFrame:
    """Add the prediction interval bounds ``low_temperature`` and ``high_temperature``."""
    corrected = F.col("corrected_temperature")
    return _with_spread(warehouse, correct_bias(warehouse, forecasts)).select(
        *forecasts.columns,
        (corrected - F.col("spread.high")).alias("low_temperature"),
        (corrected - F.col("spread.low")).alias("high_temperature"),
    )


def blend_forecasts(
    warehouse: Warehouse, forecasts: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return the number of ``models``, raw ``mean_temperature`` and ``blended_temperature`` for each case.

    The blend is the inverse-variance weighted mean of the available bias-corrected forecasts, using each model's
    error variance at that lead time. ``passthrough_cols`` must be constant within a case.
    """
    weight = 1 / F.col("spread.variance")
    return (
        _with_spread(warehouse, correct_bias(warehouse, forecasts))
        .groupBy(*CASE_KEY, *passthrough_cols)
        .agg(
            F.count("*").alias("models"),
            round_for_output(F.avg("forecast_temperature")).alias("mean_temperature"),
            (F.sum(weight * F.col("corrected_temperature")) / F.sum(weight)).alias(
                "blended_temperature"
            ),
        )
    )
