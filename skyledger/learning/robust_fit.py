"""Fit an outlier-robust linear regression of observed on forecast temperature per city and model.

The fit minimises the Huber loss using iteratively reweighted least squares (IRLS). Each group runs in a single task.
Pairs are unique per valid time and vintage, so group size is bounded by the date range regardless of polling frequency.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.operators.series import drop_nulls

HUBER_DELTA_DEGREES = 1.5
"""Huber threshold: the loss is quadratic for residuals up to this magnitude and linear beyond it."""

_GROUP_KEYS = ["city", "model"]
_FIT_SCHEMA = "city string, model string, pairs bigint, loss double, intercept double, slope double"
_TOLERANCE = 1e-11
_MAX_STEPS = 100_000


def fit_huber_regression(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Fit a Huber regression of ``y`` on ``x`` and return the mean loss, intercept and slope."""
    weights = np.ones(len(x))
    residuals = np.full(len(x), np.inf)
    tolerance = _TOLERANCE * max(np.abs(y).max(), 1.0)
    for _ in range(_MAX_STEPS):
        mean_x = weights @ x / weights.sum()
        mean_y = weights @ y / weights.sum()
        weighted_centred_x = weights * (x - mean_x)
        slope = weighted_centred_x @ (y - mean_y) / (weighted_centred_x @ (x - mean_x))
        intercept = mean_y - slope * mean_x
        previous_residuals = residuals
        residuals = y - intercept - slope * x
        weights = HUBER_DELTA_DEGREES / np.maximum(
            np.abs(residuals), HUBER_DELTA_DEGREES
        )
        if np.abs(residuals - previous_residuals).max() < tolerance:
            clipped = np.minimum(np.abs(residuals), HUBER_DELTA_DEGREES)
            return (
                (clipped * (np.abs(residuals) - clipped / 2)).mean(),
                intercept,
                slope,
            )
    raise ArithmeticError(f"The robust line did not converge in {_MAX_STEPS} steps.")


def fit_robust_regressions(pairs: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Return the fitted ``intercept``, ``slope`` and mean ``loss`` per city and model from ``forecast_pairs`` output.

    Out-of-range temperatures are deliberately kept, since the fit is designed to handle outliers. Groups with fewer
    than ``min_pairs`` pairs or fewer than two distinct forecast values are skipped.
    """

    def fit_group(group: pa.Table) -> pa.Table:
        x = group["x"].to_numpy()
        y = group["y"].to_numpy()
        fits = (
            [fit_huber_regression(x, y)]
            if len(x) >= min_pairs and x.min() < x.max()
            else []
        )
        fit_cols = dict(
            zip(("loss", "intercept", "slope"), np.reshape(fits, (-1, 3)).T)
        )
        key_cols = {name: group[name][: len(fits)] for name in _GROUP_KEYS}
        return pa.table(key_cols | {"pairs": np.full(len(fits), len(x))} | fit_cols)

    samples = drop_nulls(pairs, "forecast_temperature", "observed_temperature")
    samples = samples.select(
        *_GROUP_KEYS, "forecast_temperature", "observed_temperature"
    ).toDF(*_GROUP_KEYS, "x", "y")
    return samples.groupBy(*_GROUP_KEYS).applyInArrow(fit_group, _FIT_SCHEMA)
