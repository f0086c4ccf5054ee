"""Tests for reports and sensor checks, using small inputs with hand-computed results."""

import pytest

from skyledger.monitoring.sensors import find_observation_gaps, detect_sensor_faults
from skyledger.reports.conditions import (
    DAILY_SUMMARY,
    resample_hourly_temperatures,
    compute_rolling_conditions,
    store_daily_summary,
)
from skyledger.reports.rain_areas import track_rain_areas
from skyledger.reports.vintages import forecast_versions
from skyledger.schemas import DAILY_FORECAST, OBSERVATIONS
from skyledger.sources.dataset import Dataset
from tests.builders import at, city, forecast, locations, observed, stored
from tests.comparison import assert_rows, run_sql


def temperatures(spark, *readings):
    return stored(
        spark,
        OBSERVATIONS,
        *(observed(hours, temperature=value) for hours, value in readings)
    )


def test_gaps_count_missing_hours_excluding_endpoints(spark):
    gaps = find_observation_gaps(
        temperatures(spark, *((hours, None) for hours in (0, 1.9, 4, 6, 6, 50.5)))
    )
    assert_rows(
        gaps.drop("city"),
        [(at(1.9), at(4), 2), (at(4), at(6), 1), (at(6), at(50.5), 44)],
    )


def test_out_of_range_value_is_not_a_spike_and_does_not_reset_frozen_streak(spark):
    values = [7, 7, 7, -99, 7, 7, 7, 15.1, 7, 15, 7, 7, 7, 7, 7]
    faults = detect_sensor_faults(temperatures(spark, *enumerate(values))).select(
        "id", "fault"
    )
    assert_rows(
        faults,
        [
            *((row_id, "frozen") for row_id in (1, 2, 3, 5, 6, 7)),
            (4, "range"),
            (8, "spike"),
        ],
    )


def test_only_short_gaps_are_interpolated(spark):
    resampled = resample_hourly_temperatures(
        temperatures(spark, (0.5, 1), (1, -99), (2, 4), (8.5, 0))
    )
    expected = [(at(1), 2.0, "interpolated"), (at(2), 4.0, "observed")]
    expected += [(at(hour), None, "missing") for hour in range(3, 9)]
    assert_rows(resampled.drop("city"), expected)


def test_rolling_window_excludes_row_exactly_24_hours_earlier(spark):
    rolling = compute_rolling_conditions(
        temperatures(spark, (5, 1), (6, 2), (29, 4), (29.5, -99), (80, 8))
    )
    expected = [
        (at(5), 1, 1.0),
        (at(6), 2, 1.5),
        (at(29), 2, 3.0),
        (at(29.5), 3, 3.0),
        (at(80), 1, 8.0),
    ]
    assert_rows(rolling.select("observed_at", "observed", "mean_temperature"), expected)


def test_daily_summary_overwrites_only_reprocessed_day(spark, warehouse):
    store_daily_summary(warehouse, temperatures(spark, (1, 1), (25, 2)))
    store_daily_summary(warehouse, temperatures(spark, (25, 2), (26, 4)))
    summary = warehouse.read(DAILY_SUMMARY).select(
        "valid_date", "observed", "mean_temperature"
    )
    assert_rows(summary, [(at(0).date(), 1, 1.0), (at(24).date(), 2, 3.0)])


def test_reverting_to_previous_value_starts_new_version(spark):
    vintages = (
        forecast(48, issue_hour, max_temperature=value)
        for issue_hour, value in enumerate([None, None, 9, None])
    )
    versions = forecast_versions(stored(spark, DAILY_FORECAST, *vintages))
    expected = [(at(0), at(2), 2, None), (at(2), at(3), 1, 9.0), (at(3), None, 1, None)]
    assert_rows(
        versions.select("stood_from", "stood_until", "vintages", "max_temperature"),
        expected,
    )


def test_rain_area_is_tracked_through_moves_splits_and_merges(spark):
    hourly_grids = [
        "####....",
        ".####...",
        ".###.#..",
        "..####..",
        "........",
        "#.......",
    ]
    cities = locations(
        spark,
        *(city(str(cell), latitude="0.1", longitude=str(cell / 2)) for cell in range(8))
    )
    observations = (
        observed(hour, str(cell), max_rainfall=float(symbol == "#"))
        for hour, grid in enumerate(hourly_grids)
        for cell, symbol in enumerate(grid)
    )
    areas = (
        track_rain_areas(stored(spark, OBSERVATIONS, *observations), cities)
        .orderBy("area_id")
        .collect()
    )
    assert [(area.cells, area.age_hours, area.origin, area.fate) for area in areas] == [
        (4, 0, "formed", "continues"),
        (4, 1, "continued", "splits"),
        (3, 2, "continued", "continues"),
        (1, 0, "split_off", "absorbed"),
        (4, 3, "merged", "ends"),
        (1, 0, "formed", "ends"),
    ]
    first, moved, _, split_off, merged, _ = areas
    assert merged.track_id == first.area_id and first.speed_kmh is None
    assert (split_off.from_area, split_off.to_area) == (moved.area_id, merged.area_id)
    assert (moved.speed_kmh, moved.heading) == pytest.approx((55.6, 90), abs=0.01)


def test_tracks_cover_every_wet_cell_with_one_area_per_hour(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    areas = track_rain_areas(dataset.observations, dataset.locations).toPandas()
    assert areas.cells.sum() == len(run_sql("wet_cells", data_dir).fetchall())
    assert all(
        sorted(ages) == list(range(len(ages)))
        for _, ages in areas.groupby("track_id").age_hours
    )
