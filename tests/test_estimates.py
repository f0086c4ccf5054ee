"""Tests comparing approximate reports with exact results on a sample dataset."""

import numpy as np
import pandas as pd

from skyledger.learning.jobs import analog_days
from skyledger.monitoring.jobs import (
    approx_forecast_coverage,
    approx_latency_percentiles,
)
from skyledger.verification.jobs import approx_error_quantiles
from tests.comparison import run_sql


def assert_quantiles(values, estimates):
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        assert (values <= estimate).mean() >= quantile - 0.001 and (
            values < estimate
        ).mean() <= quantile + 0.001


def group_with_rollup(df, keys):
    """Group by the keys and add rollup groups in which the last key is replaced by None."""
    rollup_groups = {(*key, None): group for key, group in df.groupby(keys[:-1])}
    return dict(iter(df.groupby(keys))) | rollup_groups


def test_error_quantiles(spark, data_dir):
    pairs = run_sql("temperature_pairs", data_dir).df()
    groups = dict(
        iter(pairs.error.abs().groupby([pairs.model, pairs.lead_hours // 6 * 6]))
    )
    for row in approx_error_quantiles(spark, data_dir).collect():
        errors = groups.pop((row.model, row.lead_band))
        assert row.pairs == len(errors)
        assert_quantiles(errors, {0.5: row.p50, 0.9: row.p90, 0.99: row.p99})
    assert not groups


def test_latency_percentiles(spark, data_dir):
    attempts = run_sql("distinct_attempts", data_dir).df().dropna(subset="elapsed_ms")
    groups = group_with_rollup(
        attempts.assign(hour=attempts.run_ts.dt.floor("h")),
        ["feed", "provider", "hour"],
    )
    for row in approx_latency_percentiles(spark, data_dir).collect():
        latencies = groups.pop((row.feed, row.provider, row.run_hour)).elapsed_ms
        assert (row.attempts, row.slowest_ms) == (len(latencies), latencies.max())
        assert_quantiles(
            latencies, {0.5: row.p50_ms, 0.95: row.p95_ms, 0.99: row.p99_ms}
        )
    assert not groups


def test_forecast_coverage(spark, data_dir):
    target_cols = ["city", "valid_date", "valid_time"]
    df = pd.read_parquet(
        f"{data_dir}/hourly_forecast.parquet",
        columns=["model", "forecast_taken", *target_cols],
    ).dropna()
    groups = group_with_rollup(
        df.assign(day=df.forecast_taken.dt.date), ["model", "day"]
    )
    for row in approx_forecast_coverage(spark, data_dir).collect():
        group = groups.pop((row.model, row.taken_date))
        assert row.row_count == len(group)
        exact_counts = group.city.nunique(), len(group[target_cols].drop_duplicates())
        assert np.allclose((row.cities, row.targets), exact_counts, rtol=0.03)
    assert not groups


def test_analog_days_have_high_nearest_neighbour_recall(spark, data_dir):
    df = run_sql("observation_series", data_dir).df()
    df = df[df.valid_time.str.endswith(":00:00") & (df.temperature.abs() <= 60)]
    profiles = df.pivot(
        index=["city", "valid_date"], columns="valid_time", values="temperature"
    ).dropna()
    analogs = analog_days(spark, data_dir).toPandas()
    analogs_by_city_day = dict(iter(analogs.groupby(["city", "valid_date"])))
    n_correct = 0
    for (city, day), profile in profiles.iterrows():
        earlier_profiles = profiles[profiles.index.get_level_values("valid_date") < day]
        if nearest_distances := sorted(
            np.linalg.norm(earlier_profiles - profile, axis=1)
        )[:5]:
            matches = analogs_by_city_day.pop((city, day.date()))
            matched_profiles = earlier_profiles.loc[
                list(zip(matches.analog_city, pd.to_datetime(matches.analog_date)))
            ]
            assert len(matches) == len(nearest_distances)
            assert np.allclose(
                matches.distance, np.linalg.norm(matched_profiles - profile, axis=1)
            )
            n_correct += (matches.distance <= nearest_distances[-1] + 1e-9).sum()
    assert not analogs_by_city_day and n_correct >= 0.93 * len(analogs)
