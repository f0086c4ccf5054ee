"""Tests for forecast verification metrics against hand-computed values."""

import math

import pytest

from skyledger.providers import MODELS
from skyledger.schemas import HOURLY_FORECAST, OBSERVATIONS
from skyledger.verification import rain, ranking, temperature
from skyledger.verification.pairs import forecast_pairs
from skyledger.verification.wind import compute_wind_error_by_lead
from tests.builders import forecast, observed, stored
from tests.comparison import assert_rows


def build_forecast_pairs(spark, forecasts, observations):
    return forecast_pairs(
        stored(spark, HOURLY_FORECAST, *forecasts),
        stored(spark, OBSERVATIONS, *observations),
    )


def test_deduplication_keeps_latest_record_even_if_invalid(spark):
    forecasts = [
        forecast(5, 3.5, temperature=0.0),
        forecast(5, 3.5, temperature=13.0),
        forecast(5, 4, temperature=9.0),
        forecast(5, 5.5, temperature=50.0),
        forecast(6, 5, temperature=50.0),
    ]
    observations = [
        observed(5, temperature=10.0),
        observed(6, temperature=10.0),
        observed(6, temperature=-99.0),
    ]
    errors_df = temperature.compute_error_by_lead(
        build_forecast_pairs(spark, forecasts, observations)
    )
    assert_rows(errors_df, [("MetOffice", 1, 2, 1.0, 2.0, math.sqrt(5))])


def test_persistence_baseline_uses_only_recent_observations_available_at_forecast_time(
    spark,
):
    observations = [
        observed(hour, temperature=value)
        for hour, value in ((0, 6.0), (1, -99.0), (20, 10.0))
    ]
    pairs_df = build_forecast_pairs(
        spark,
        [forecast(20, issue_hour, temperature=11.0) for issue_hour in (-1, 6, 7)],
        observations,
    )
    skill_df = temperature.compute_skill_over_persistence(
        pairs_df, stored(spark, OBSERVATIONS, *observations)
    )
    assert_rows(skill_df, [("MetOffice", 14, 1, 1.0, 4.0, 0.75)])


def test_ensemble_scores(spark):
    members = [
        forecast(5, 5, model, temperature=value)
        for model, value in zip(MODELS, (11.0, 12.0, 16.0))
    ]
    scores_df = temperature.compute_ensemble_scores(
        build_forecast_pairs(spark, members, [observed(5, temperature=10.0)])
    )
    assert_rows(scores_df, [(0, 1, 3 - 10 / 9, math.sqrt(7), 3.0, 1)])


def test_models_with_equal_error_share_rank_and_split_pairwise_win(spark):
    forecasts = [
        forecast(5, 5, model, temperature=value)
        for model, value in zip(MODELS, (0.1, 0.5, 0.3, 9.0))
    ]
    pairs_df = build_forecast_pairs(spark, forecasts, [observed(5, temperature=0.3)])
    assert_rows(
        ranking.rank_models(pairs_df).select("model", "model_rank"),
        zip(MODELS, (2, 2, 1, 4)),
    )
    assert_rows(
        ranking.estimate_model_strengths(pairs_df).select("model", "wins"),
        zip(MODELS, (1.5, 1.5, 3.0, 0.0)),
    )


def test_wind_errors_convert_units_and_wrap_around_north(spark):
    forecasts = (
        forecast(5, 5, model, wind_speed=36.0, wind_direction=350.0)
        for model in ("MetOffice", "AccuWeather")
    )
    observations_df = stored(
        spark, OBSERVATIONS, observed(5, wind_speed=8.0, wind_direction="nne ")
    )
    errors_df = compute_wind_error_by_lead(
        stored(spark, HOURLY_FORECAST, *forecasts), observations_df
    )
    assert_rows(
        errors_df,
        [("MetOffice", 0, 1, 28.0, 1, 32.5), ("AccuWeather", 0, 1, 2.0, 1, 32.5)],
    )


@pytest.fixture
def rain_pairs(spark):
    samples = [
        (100.0, 0.2),
        (50.0, 0.2),
        (50.0, 0.0),
        (0.0, 0.0),
        (255.0, 0.0),
        (50.0, None),
    ]
    forecasts = (
        forecast(hour, 0, rain_probability=probability, rain_volume=probability)
        for hour, (probability, _) in enumerate(samples)
    )
    return build_forecast_pairs(
        spark,
        forecasts,
        (
            observed(hour, max_rainfall=rainfall)
            for hour, (_, rainfall) in enumerate(samples)
        ),
    )


def test_brier_score(rain_pairs):
    assert_rows(
        rain.compute_brier_scores(rain_pairs), [("MetOffice", 0, 4, 0.5, 0.125, 0.5)]
    )


def test_reliability_table(rain_pairs):
    expected = [(0, 1, 0, 0.0, 0.0), (50, 2, 1, 50.0, 50.0), (90, 1, 1, 100.0, 100.0)]
    assert_rows(rain.build_reliability_table(rain_pairs).drop("model"), expected)


def test_roc_curve_gives_ties_half_credit_and_requires_both_classes(rain_pairs):
    expected = [
        (100.0, 0.5, 0.0, 0.875),
        (50.0, 1.0, 0.5, 0.875),
        (0.0, 1.0, 1.0, 0.875),
    ]
    assert_rows(rain.compute_roc_curves(rain_pairs).drop("model"), expected)
    assert_rows(
        rain.compute_roc_curves(rain_pairs.filter("lead_hours = 0")).drop("model"),
        [(100.0, 1.0, None, None)],
    )


def test_contingency_table(rain_pairs):
    assert_rows(
        rain.build_contingency_table(rain_pairs),
        [("Alder", "MetOffice", 2, 0, 2, 1, 0.5)],
    )
