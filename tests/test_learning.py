"""Tests for fitted models: holdout accuracy, optimality and data leakage."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.defaults import HOLDOUT_START
from skyledger.learning import jobs, temperature
from skyledger.learning.calibration import pool_adjacent_violators
from skyledger.learning.climates import CLIMATE_CENTRES, FEATURES, cluster_climates
from skyledger.learning.nowcast import (
    RAIN_NOWCAST,
    fit_nowcast,
    predict_rain,
    build_rain_features,
)
from skyledger.learning.robust_fit import (
    HUBER_DELTA_DEGREES,
    fit_huber_regression,
    fit_robust_regressions,
)
from skyledger.schemas import OBSERVATIONS, double_columns
from skyledger.sources.dataset import Dataset
from skyledger.sources.warehouse import Warehouse
from skyledger.verification.jobs import model_strength_ranking
from skyledger.verification.ranking import fit_bradley_terry
from tests.builders import at, make_df, observed, stored
from tests.comparison import assert_rows, run_sql

PAIR_COLUMNS = {
    "city": "string",
    "model": "string",
    "forecast_taken": "timestamp_ntz",
    "valid_at": "timestamp_ntz",
}
PAIR_COLUMNS |= double_columns("forecast_temperature", "observed_temperature", "error")


@pytest.fixture(scope="module")
def pairs(data_dir):
    pdf = run_sql("temperature_pairs", data_dir).df()
    return pdf.assign(held_out=pdf.valid_at.dt.date >= HOLDOUT_START)


def mean_error(pdf, column):
    assert np.isfinite(pdf[column]).all()
    return (pdf[column] - pdf.observed_temperature).abs().mean()


def test_bias_correction_reduces_holdout_mae_by_ten_percent(spark, data_dir, pairs):
    pdf = jobs.temperature_bias_correction(spark, data_dir).toPandas()
    assert len(pdf) == pairs.held_out.sum()
    assert mean_error(pdf, "forecast_temperature") == pytest.approx(
        pairs.error[pairs.held_out].abs().mean()
    )
    assert mean_error(pdf, "corrected_temperature") <= 0.9 * mean_error(
        pdf, "forecast_temperature"
    )


def test_blend_outperforms_unweighted_mean(spark, data_dir, pairs):
    pdf = jobs.model_blend(spark, data_dir).toPandas()
    keys = ["city", "forecast_taken", "valid_at"]
    expected = (
        pairs[pairs.held_out]
        .groupby(keys)
        .temperature.agg(["size", "mean"])
        .query("size >= 2")
        .reset_index()
    )
    assert_rows(
        pdf[[*keys, "models", "mean_temperature"]].itertuples(index=False),
        expected.itertuples(index=False),
    )
    assert mean_error(pdf, "blended_temperature") <= 0.9 * mean_error(
        pdf, "mean_temperature"
    )


def test_intervals_have_80_percent_coverage_and_are_narrower_than_raw_errors(
    spark, data_dir, pairs
):
    pdf = jobs.temperature_prediction_intervals(spark, data_dir).toPandas()
    widths = pdf.high_temperature - pdf.low_temperature
    assert len(pdf) == pairs.held_out.sum() and (widths >= 0).all()
    assert (
        0.76
        <= pdf.observed_temperature.between(
            pdf.low_temperature, pdf.high_temperature
        ).mean()
        <= 0.84
    )
    assert widths.mean() < np.ptp(pairs.error[~pairs.held_out].quantile([0.1, 0.9]))


def test_nowcast_outperforms_persistence_baseline(spark, data_dir):
    pdf = jobs.rain_nowcast(spark, data_dir).toPandas()
    series = run_sql("observation_series", data_dir).df().dropna(subset="max_rainfall")
    is_wet = {
        (row.city, row.valid_at): row.max_rainfall > 0 for row in series.itertuples()
    }
    expected = [
        (name, valid_at, wet_now, is_wet[next_key])
        for (name, valid_at), wet_now in is_wet.items()
        if valid_at.date() >= HOLDOUT_START
        and (next_key := (name, valid_at + np.timedelta64(1, "h"))) in is_wet
    ]
    assert_rows(pdf.drop(columns="wet_chance").itertuples(index=False), expected)
    assert pdf.wet_chance.between(0, 1).all()
    assert ((pdf.wet_chance - pdf.wet_next) ** 2).mean() <= 0.9 * (
        pdf.wet_now != pdf.wet_next
    ).mean()


def test_holdout_observations_do_not_leak_into_training(spark, data_dir, tmp_path):
    dataset = Dataset(spark, data_dir)
    altered_dir = str(tmp_path / "altered")
    shift = (F.col("valid_date") >= HOLDOUT_START).cast("int") * 5
    altered = dataset.observations.withColumns(
        {name: F.col(name) + shift for name in ("temperature", "max_rainfall")}
    )
    altered.write.parquet(f"{altered_dir}/observations.parquet")
    dataset.hourly_forecast.write.parquet(f"{altered_dir}/hourly_forecast.parquet")
    warehouses = []
    for source_dir, out_dir in (
        (data_dir, str(tmp_path / "one")),
        (altered_dir, str(tmp_path / "other")),
    ):
        jobs.model_blend(spark, source_dir, out_dir)
        jobs.rain_nowcast(spark, source_dir, out_dir)
        warehouses.append(Warehouse(spark, out_dir))
    for table in (
        temperature.HOURLY_BIAS,
        temperature.LOCAL_BIAS,
        temperature.ERROR_SPREAD,
        RAIN_NOWCAST,
    ):
        assert warehouses[0].days(table)
        assert_rows(*(warehouse.read(table) for warehouse in warehouses))


def test_unseen_cities_and_models_use_fallback_estimates(spark, warehouse):
    training_rows = [
        ("Alder", "Known", at(24 * day), at(24 * day), 0, 0, 2 + day % 3 - 1)
        for day in range(180)
    ]
    temperature.fit_bias_and_spread(
        warehouse, make_df(spark, PAIR_COLUMNS, training_rows)
    )
    forecast_keys = [
        ("Alder", "Known", at(0)),
        ("Birch", "Known", at(-500)),
        ("Cedar", "Unknown", at(0)),
    ]
    forecasts = make_df(
        spark, PAIR_COLUMNS, ((*key, at(0), 10.0) for key in forecast_keys)
    )
    corrected = temperature.correct_bias(warehouse, forecasts).select(
        "city", "corrected_temperature"
    )
    assert_rows(corrected, [("Alder", 8.02), ("Birch", 8.2), ("Cedar", 10.0)])
    for row in temperature.predict_intervals(warehouse, forecasts).collect():
        assert row.high_temperature - row.low_temperature == pytest.approx(2, abs=0.05)


def test_models_fitted_on_empty_data_still_predict(spark, warehouse):
    temperature.fit_bias_and_spread(warehouse, make_df(spark, PAIR_COLUMNS, []))
    forecasts = make_df(
        spark,
        PAIR_COLUMNS,
        [("Alder", "One", at(0), at(1), 10.0), ("Alder", "Other", at(0), at(1), 12.0)],
    )
    assert_rows(
        temperature.blend_forecasts(warehouse, forecasts).select("blended_temperature"),
        [(11.0,)],
    )
    fit_nowcast(warehouse, build_rain_features(stored(spark, OBSERVATIONS)))
    rain_features = build_rain_features(
        stored(spark, OBSERVATIONS, observed(0, max_rainfall=1.0))
    )
    assert_rows(
        predict_rain(warehouse, rain_features).select("wet_next", "wet_chance"),
        [(None, 1.0)],
    )


def assert_minimises_huber_loss(fit, x, y):
    """Assert that the fit minimises the Huber loss. The loss is convex, so this is equivalent to a zero gradient."""
    residuals = y - fit.intercept - fit.slope * x
    clipped_residuals = np.clip(residuals, -HUBER_DELTA_DEGREES, HUBER_DELTA_DEGREES)
    assert (clipped_residuals.mean(), (clipped_residuals * x).mean()) == pytest.approx(
        (0, 0), abs=1e-6
    )
    losses = np.where(
        np.abs(residuals) <= 1.5, residuals**2 / 2, 1.5 * (np.abs(residuals) - 0.75)
    )
    assert (fit.pairs, fit.loss) == (len(x), pytest.approx(losses.mean(), rel=1e-9))


def test_robust_regressions_minimise_huber_loss(spark, data_dir):
    pdf = (
        run_sql("forecast_pairs", data_dir)
        .df()
        .dropna(subset=["temperature", "observed_temperature"])
    )
    groups = {
        key: group
        for key, group in pdf.groupby(["city", "model"])
        if len(group) >= 30 and group.temperature.nunique() > 1
    }
    for fit in jobs.robust_bias_fit(spark, data_dir).collect():
        group = groups.pop((fit.city, fit.model))
        assert_minimises_huber_loss(fit, group.temperature, group.observed_temperature)
    assert not groups


def test_regression_is_robust_to_sensor_outliers(spark):
    rng = np.random.default_rng(6)
    xs = {"large": rng.uniform(0, 20, 400), "small": rng.uniform(0, 20, 40)}
    xs |= {"too few": np.arange(29.0), "constant": np.ones(50)}
    ys = {
        name: np.where(rng.random(len(x)) < 0.05, -99, rng.normal(2 + 0.9 * x, 0.5))
        for name, x in xs.items()
    }
    rows = (
        (name, "Any", None, None, x, y)
        for name in xs
        for x, y in zip(xs[name], ys[name])
    )
    fits = fit_robust_regressions(make_df(spark, PAIR_COLUMNS, rows)).collect()
    assert {fit.city for fit in fits} == {"large", "small"}
    for fit in fits:
        assert_minimises_huber_loss(fit, xs[fit.city], ys[fit.city])
        assert fit.slope == pytest.approx(0.9, abs=0.1)


def test_huber_regression_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr("skyledger.learning.robust_fit._MAX_STEPS", 2)
    with pytest.raises(ArithmeticError, match="converge"):
        fit_huber_regression(np.arange(5.0), np.array([0, 1, 2, 3, -99.0]))


def test_model_strengths_reproduce_observed_win_counts(spark, data_dir):
    comparisons = run_sql("model_duels", data_dir).df()
    ratings = model_strength_ranking(spark, data_dir).toPandas()
    totals = (
        comparisons.groupby(["city", "model"])[["duels", "wins"]].sum().reset_index()
    )
    assert_rows(
        ratings.drop(columns="strength").itertuples(index=False),
        totals.itertuples(index=False),
    )
    pair_counts = comparisons.set_index(["city", "model", "rival"]).duels.to_dict()
    for name, city_ratings in ratings.groupby("city"):
        assert city_ratings.strength.sum() == pytest.approx(1)
        for row in city_ratings.itertuples():
            expected_wins = sum(
                (pair_counts.get((name, row.model, rival.model), 0) + 2)
                * row.strength
                / (row.strength + rival.strength)
                for rival in city_ratings.itertuples()
                if rival.model != row.model
            )
            assert expected_wins == pytest.approx(
                row.wins + len(city_ratings) - 1, rel=1e-9
            )


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from([0, 1, 7, 500, 1_000_000]), min_size=16, max_size=16))
def test_bradley_terry_converges_on_imbalanced_win_counts(counts):
    wins = (np.reshape(counts, (4, 4)) + 1.0) * (1 - np.eye(4))
    strengths = fit_bradley_terry(wins)
    expected = (
        (wins + wins.T) * strengths[:, None] / (strengths[:, None] + strengths)
    ).sum(axis=1)
    assert expected == pytest.approx(wins.sum(axis=1), rel=1e-8)


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(st.booleans(), min_size=1, max_size=6), min_size=1, max_size=10)
)
def test_pool_adjacent_violators_matches_max_min_formula(bins):
    sizes = [len(outcomes) for outcomes in bins]
    wet_counts = [sum(outcomes) for outcomes in bins]
    _, probabilities = pool_adjacent_violators(sizes, wet_counts)
    for i, probability in enumerate(probabilities):
        ends = range(i + 1, len(bins) + 1)
        minima = (
            min(sum(wet_counts[start:end]) / sum(sizes[start:end]) for end in ends)
            for start in range(i + 1)
        )
        assert math.isclose(probability, max(minima))


def test_cities_are_assigned_to_nearest_centroid(spark, data_dir, warehouse):
    cities = jobs.city_climate_clusters(spark, data_dir, warehouse.path).toPandas()
    valid_observations = (
        run_sql("observation_series", data_dir)
        .df()
        .query("abs(temperature) <= 60 and wind_speed >= 0")
    )
    climates = [
        (
            name,
            group.temperature.mean(),
            group.temperature.std(ddof=0),
            group.wind_speed.mean(),
        )
        for name, group in valid_observations.groupby("city")
        if len(group) >= 48
    ]
    assert_rows(cities.drop(columns="cluster").itertuples(index=False), climates)
    features = cities[list(FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    sq_distances = (
        (scaled.to_numpy()[:, None] - scaled.groupby(cities.cluster).mean().to_numpy())
        ** 2
    ).sum(axis=2)
    assert (
        set(cities.cluster) == {0, 1, 2, 3}
        and (sq_distances.argmin(axis=1) == cities.cluster).all()
    )
    assert sq_distances.min(axis=1).sum() <= 0.55 * (scaled.to_numpy() ** 2).sum()
    warehouse.refresh()
    centroids = features.groupby(cities.cluster).mean()
    assert_rows(warehouse.read(CLIMATE_CENTRES).drop("cities"), centroids.itertuples())


@pytest.mark.parametrize(
    "warmths", [[], [1], [1, 1, 2], [1] * 200 + [2, 3, 4]], ids=len
)
def test_cluster_count_matches_distinct_point_count(spark, warmths):
    climates = make_df(
        spark,
        double_columns(*FEATURES),
        ((mean_temp, 3.0, 5.0) for mean_temp in warmths),
    )
    assert cluster_climates(climates).select("cluster").distinct().count() == len(
        set(warmths)
    )
