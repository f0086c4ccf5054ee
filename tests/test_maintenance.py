"""Tests for maintenance jobs that modify stored rows."""

from datetime import datetime
from pathlib import Path

import pytest

from skyledger.maintenance import current_forecast
from skyledger.maintenance.cleanup import compact_tables, repair_city_names
from skyledger.maintenance.gauge_archive import GAUGE_ARCHIVE, merge_gauge_readings
from skyledger.maintenance.recovery import recover_observations
from skyledger.schemas import DAILY_FORECAST, HOURLY_FORECAST, OBSERVATIONS
from tests.builders import (
    at,
    city,
    forecast,
    make_df,
    make_gauge_response,
    locations,
    observed,
    make_response,
    responses,
    stored,
)
from tests.comparison import assert_rows


def publish_rows(warehouse, table, *rows):
    return warehouse.publish(table, stored(warehouse.spark, table, *rows))


def test_compaction_keeps_lowest_id_among_exact_duplicates(warehouse):
    rows = [
        observed(0, temperature=0.0),
        observed(0, temperature=-0.0),
        observed(0),
        {},
        {},
        observed(0, "alder"),
    ]
    publish_rows(warehouse, OBSERVATIONS, *rows)
    for copies in (2, 1):
        deduplicated = compact_tables(
            warehouse, {OBSERVATIONS: warehouse.read(OBSERVATIONS)}
        )
        assert_rows(
            deduplicated.select("id", "copies"),
            [(1, copies), (3, 1), (4, copies), (6, 1)],
        )
    assert warehouse.read(OBSERVATIONS).columns == list(OBSERVATIONS.columns)


def test_city_names_are_repaired_only_on_unique_match(spark, warehouse):
    cases = {
        "Alder": ("Alder", "exact"),
        " ALDER ": (" ALDER ", "ambiguous"),
        "TŶ MAWR ": ("Tŷ Mawr", "repaired"),
        "Ty Mawr": ("Ty Mawr", "unknown"),
        None: (None, "unknown"),
    }
    observations = publish_rows(
        warehouse, OBSERVATIONS, *(observed(0, name) for name in cases)
    )
    configured_cities = locations(spark, city("Alder"), city("alder"), city("Tŷ Mawr"))
    report = repair_city_names(
        warehouse, {OBSERVATIONS: observations}, configured_cities
    )
    assert_rows(
        report.select("city", "new_city", "outcome"),
        [(old, *result) for old, result in cases.items()],
    )
    assert_rows(
        warehouse.read(OBSERVATIONS).select("id", "city"),
        enumerate((new for new, _ in cases.values()), 1),
    )


def test_recovery_inserts_each_missing_hour_once(spark, warehouse):
    def make_poll(run_hour, *records):
        payload = [
            {"datetime": f"{at(hour).isoformat()}Z", "temperature": value}
            for hour, value in records
        ]
        return make_response("observation", "MetOffice", payload, run_ts=at(run_hour))

    publish_rows(warehouse, OBSERVATIONS, observed(1))
    landed = responses(
        spark,
        make_poll(4, (1, 1), (2, 2), (3, 3)),
        make_poll(5, (2, 20), (2, "21"), (3, "n/a"), (4, "NaN")),
    )
    inserted = recover_observations(warehouse, landed).select(
        "valid_time", "temperature", "avg_rainfall"
    )
    assert_rows(
        inserted,
        [("02:00:00", 21.0, None), ("03:00:00", 3.0, None), ("04:00:00", None, None)],
    )
    assert recover_observations(warehouse, landed).isEmpty()
    assert warehouse.read(OBSERVATIONS).select("id").distinct().count() == 4


def test_gauge_archive_merge_is_order_independent(spark, warehouse):
    earlier_batch = [make_gauge_response("1", [5, 1], run_ts=at(1))]
    later_batch = [
        make_gauge_response("1", [2, 1, 7], run_ts=at(2)),
        make_gauge_response("1", [3], run_ts=at(2), city="Birch"),
    ]
    for batch in (later_batch, earlier_batch, later_batch):
        merge_gauge_readings(warehouse, responses(spark, *batch))
    expected = [
        (at(0), 3.0, at(1), at(2), True),
        (at(0.25), 1.0, at(1), at(2), False),
        (at(0.5), 7.0, at(2), at(2), False),
    ]
    assert_rows(warehouse.read(GAUGE_ARCHIVE).drop("provider", "station_id"), expected)


def test_serving_table_ignores_older_and_replayed_runs(spark, warehouse):
    def make_batch(*rows):
        lineage = (
            {"run_ts": at(run_hour), "record_no": record_no}
            for _, run_hour, record_no in rows
        )
        forecasts = (
            forecast(hour, int(run_hour), temperature=run_hour + record_no)
            for hour, run_hour, record_no in rows
        )
        return make_df(
            spark,
            HOURLY_FORECAST.columns,
            (metadata | row for metadata, row in zip(lineage, forecasts)),
        )

    history = [
        forecast(10, 2, temperature=-1.0),
        forecast(11, 3, temperature=-2.0),
        forecast(11, 3),
        {},
    ]
    current_forecast.merge_stored_forecasts(
        warehouse, stored(spark, HOURLY_FORECAST, *history)
    )
    newer_batch = make_batch((10, 2.5, 0), (10, 2.5, 1), (11, 2.5, 2), (12, 2.5, 3))
    for batch in (newer_batch, make_batch((10, 2.25, 9), (12, 1.5, 9)), newer_batch):
        current_forecast.merge_landed_forecasts(warehouse, batch)
    actual = current_forecast.read_current_forecast(warehouse).select(
        "valid_time", "temperature", "outcome"
    )
    assert_rows(
        actual,
        [
            ("10:00:00", 3.5, "updated"),
            ("11:00:00", None, "kept"),
            ("12:00:00", 5.5, "inserted"),
        ],
    )
