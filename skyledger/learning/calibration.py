"""Calibrate each model's forecast rain probability against the observed frequency of rain."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import Table
from skyledger.sources.scratch import materialise
from skyledger.verification.rain import count_outcomes_by_probability

RAIN_CALIBRATION = Table(
    "rain_calibration",
    {
        "model": "string",
        "rain_probability": "double",
        "pairs": "bigint",
        "wet_pairs": "bigint",
        "calibrated": "double",
    },
)

_LEVEL_COLUMNS = ["model", "rain_probability", "pairs", "wet_pairs"]


def pool_adjacent_violators(
    pair_counts: Sequence[int], wet_counts: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Pool sorted levels until rain frequency is increasing. Return each level's pool start index and frequency."""
    pools: list[tuple[int, int, int]] = []
    for start, (size, wet_count) in enumerate(zip(pair_counts, wet_counts)):
        while pools and pools[-1][2] * size >= wet_count * pools[-1][1]:
            start, previous_size, previous_wet_count = pools.pop()
            size = size + previous_size
            wet_count = wet_count + previous_wet_count
        pools.append((start, size, wet_count))
    starts, sizes, pool_wet_counts = np.array(pools).T
    levels_per_pool = np.diff(starts, append=len(pair_counts))
    return np.repeat(starts, levels_per_pool), np.repeat(
        pool_wet_counts / sizes, levels_per_pool
    )


def _pool_levels(levels: pa.Table) -> pa.Table:
    levels = levels.select(_LEVEL_COLUMNS).sort_by("rain_probability")
    starts, probs = pool_adjacent_violators(
        levels["pairs"].to_pylist(), levels["wet_pairs"].to_pylist()
    )
    return levels.append_column(
        "pool", levels["rain_probability"].take(starts)
    ).append_column("calibrated", [probs])


def _pool_by_group(levels: DataFrame, *keys: str) -> DataFrame:
    schema = f"{levels.select(*_LEVEL_COLUMNS).schema.toDDL()}, pool double, calibrated double"
    return levels.groupBy(*keys).applyInArrow(_pool_levels, schema)


def calibrate_rain_probability(pairs: DataFrame) -> DataFrame:
    """Build ``RAIN_CALIBRATION`` rows by isotonic regression of observed rain on each model's forecast probability.

    Pooling is order-independent, so levels are first pooled within bands of one percentage point. The final pass
    then only processes each model's pools rather than all of its levels.
    """
    levels = count_outcomes_by_probability(pairs).withColumn(
        "band", F.floor("rain_probability")
    )
    levels = materialise(_pool_by_group(levels, "model", "band").drop("calibrated"))
    pools = (
        levels.groupBy("model", "pool")
        .agg(F.sum("pairs"), F.sum("wet_pairs"))
        .toDF(*_LEVEL_COLUMNS)
    )
    calibrated = _pool_by_group(pools, "model").select(
        "model", F.col("rain_probability").alias("pool"), "calibrated"
    )
    return levels.join(calibrated, ["model", "pool"]).select(*RAIN_CALIBRATION.columns)
