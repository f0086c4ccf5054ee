"""Predict the probability of rain at a city's gauges one hour ahead, using only observations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR
from skyledger.operators.series import observation_series, drop_nulls
from skyledger.schemas import Table
from skyledger.sources.warehouse import Warehouse

_FEATURE_SCHEMA = {
    "wet_now": "boolean",
    "intensity": "int",
    "widespread": "boolean",
    "hour_before": "string",
}

RAIN_NOWCAST = Table(
    "rain_nowcast", _FEATURE_SCHEMA | {"wet_chance": "double", "base_chance": "double"}
)
"""Rain probability per feature combination, with the base rate given only ``wet_now``. Has fewer than 100 rows."""

_PRIOR_EXAMPLES = 20
"""Pseudo-count used to shrink each feature combination's probability towards the base rate."""


def build_rain_features(observations: DataFrame) -> DataFrame:
    """Build point-in-time features and the ``wet_next`` label (null if unknown) for observations with gauge data.

    ``intensity`` is the floored log2 of rainfall, clamped to [-3, 2]; ``widespread`` is true if every reading was
    positive; ``hour_before`` is ``wet``, ``dry`` or ``unknown``. Each row is exploded to its own timestamp and
    one hour either side, so a single aggregation replaces two self-joins.
    """
    hour_offset = F.col("step")
    rainfall = F.col("max_rainfall")
    rain_observations = drop_nulls(observation_series(observations), "max_rainfall")
    current, previous = F.col("now"), F.col("before")
    return (
        rain_observations.withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .groupBy(
            "city", (F.col("valid_at") - F.lit(HOUR) * hour_offset).alias("observed_at")
        )
        .agg(
            F.max(F.when(hour_offset == -1, rainfall)).alias("before"),
            F.max(F.when(hour_offset == 0, rainfall)).alias("now"),
            F.max(F.when(hour_offset == 0, F.col("min_rainfall"))).alias("least_now"),
            F.max(F.when(hour_offset == 1, rainfall > 0)).alias("wet_next"),
        )
        .filter(current.isNotNull())
        .select(
            "city",
            "observed_at",
            (current > 0).alias("wet_now"),
            F.floor(F.log2(F.least(F.greatest(current, F.lit(0.15)), F.lit(5.0))))
            .cast("int")
            .alias("intensity"),
            (F.zeroifnull("least_now") > 0).alias("widespread"),
            F.when(previous > 0, "wet")
            .when(previous <= 0, "dry")
            .otherwise("unknown")
            .alias("hour_before"),
            "wet_next",
        )
    )


def fit_nowcast(warehouse: Warehouse, features: DataFrame) -> None:
    """Estimate and save the smoothed next-hour rain probability for each feature combination."""
    total = F.col("size")
    wet_count = F.col("wet")
    wet_now_window = Window.partitionBy("wet_now")
    model = (
        features.groupBy(*_FEATURE_SCHEMA)
        .agg(F.count("wet_next").alias("size"), F.count_if("wet_next").alias("wet"))
        .withColumn(
            "base_chance",
            (F.sum(wet_count).over(wet_now_window) + 1)
            / (F.sum(total).over(wet_now_window) + 2),
        )
        .withColumn(
            "wet_chance",
            (wet_count + _PRIOR_EXAMPLES * F.col("base_chance"))
            / (total + _PRIOR_EXAMPLES),
        )
    )
    with warehouse.transaction():
        warehouse.replace(RAIN_NOWCAST, model)


def predict_rain(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Add ``wet_chance``. Unseen feature combinations fall back to the base rate, then to a persistence forecast."""
    model = warehouse.read(RAIN_NOWCAST)
    base_rates = model.groupBy("wet_now").agg(F.max("base_chance").alias("base_chance"))
    probability = F.coalesce(
        "wet_chance", "base_chance", F.col("wet_now").cast("double")
    )
    return (
        features.join(
            F.broadcast(model.drop("base_chance")), list(_FEATURE_SCHEMA), "left"
        )
        .join(F.broadcast(base_rates), "wet_now", "left")
        .select(*features.columns, probability.alias("wet_chance"))
    )
