"""Tests for ingesting city settings files and legacy exports. The malformed JSON is synthetic test data."""

import json
from datetime import date

from skyledger import schemas
from skyledger.ingest.legacy import IMPORTED_LINES, REJECTED_LINES, import_legacy_rows
from skyledger.ingest.locations import (
    CITIES,
    merge_location_files,
    parse_location_files,
)
from tests.builders import at, city, make_df, locations
from tests.comparison import assert_rows


def files(spark, *rows):
    return make_df(spark, schemas.LOCATION_FILES, rows)


def test_settings_are_parsed_verbatim_and_duplicate_keys_keep_only_last_entry(spark):
    document = r"""
        {"Alder": {"latitude": "1", "geohash": "old"}, "alder": null,
         "Tŷ": {"rainfall_stations": [], "remark": 1},
         "Alder": {"latitude": "51.50", "rainfall_stations": ["007", null, "007", "E1_"]}}"""
    invalid_docs = [
        None,
        "",
        "{}",
        '[{"Birch": {}}]',
        '{"Birch": {}, "Cedar": {"latitude": "',
    ]
    invalid_docs.append('{"A":{"country":"Wales"}},"B":{"country":"England"}')
    cities = parse_location_files(
        files(
            spark,
            *((n, at(0), text) for n, text in enumerate([document, *invalid_docs]))
        )
    )
    expected = [
        ("Alder", "51.50", ["007", None, "007", "E1_"], None),
        ("alder", None, None, None),
        ("Tŷ", None, [], None),
    ]
    assert_rows(
        cities.select("city", "latitude", "rainfall_stations", "geohash"), expected
    )


def test_merge_upserts_each_city_from_latest_file_and_ignores_older_files(
    spark, warehouse
):
    def make_file(file_id, hour, **stations):
        cities = {
            name: {"country": "England", "rainfall_stations": ids}
            for name, ids in stations.items()
        }
        return file_id, at(hour), json.dumps(cities)

    initial_cities = locations(
        spark,
        city("Same", ["1"]),
        city("Reordered", ["1", "2"]),
        city("Unnamed", ["3"]),
    )
    newer_files = [
        make_file(1, 5, Same=["1"], New=["8"]),
        make_file(2, 5, Reordered=["2", "1"], New=["9"]),
    ]
    merge_location_files(
        warehouse,
        files(spark, *newer_files, make_file(3, 4, Same=["0"])),
        initial_cities,
    )
    expected = [
        ("Same", ["1"], 1, "unchanged"),
        ("Reordered", ["2", "1"], 2, "updated"),
        ("Unnamed", ["3"], None, "unchanged"),
        ("New", ["9"], 2, "inserted"),
    ]
    assert_rows(
        warehouse.read(CITIES).select(
            "city", "rainfall_stations", "file_id", "outcome"
        ),
        expected,
    )
    merge_location_files(
        warehouse,
        files(spark, newer_files[0], make_file(4, 1, Reordered=[])),
        initial_cities,
    )
    assert_rows(
        warehouse.read(CITIES).select("city", "rainfall_stations"),
        [row[:2] for row in expected],
    )


def test_legacy_import_conforms_rows_idempotently_and_quarantines_invalid_lines(
    spark, warehouse
):
    lines = [
        (
            "observations",
            '{"Date": "2024-07-01", "Time": "05:00:00.5", "WindDirection": 22.50, "RainVolume": "x"}',
        ),
        (
            "hourly_forecast",
            '{"model": null, "Model": "A", "Source": "B", "WindDirection": "90", "id": 1}',
        ),
        (
            "daily_forecast",
            '{"Source": "B", "ForecastTaken": "2024-07-01 02:00:00", "Time": "x", "MinTemperature": 3}',
        ),
        ("scratch", "{}"),
        ("observations", "[{}]"),
        ("observations", '{"Date": "2024-02-30"}'),
        ("hourly_forecast", '{"Time": "25:00:00"}'),
        ("daily_forecast", '{"WindSpeed": "gusty"}'),
        ("observations", '{"Date":"2024-10-03"},"city":"A"'),
        ("observations", '{"Date": "2024-1-2 3"}'),
    ]
    export = make_df(
        spark,
        schemas.LEGACY_ROWS,
        ((line_id, *line) for line_id, line in enumerate(lines)),
    )
    for _ in range(2):
        import_legacy_rows(warehouse, export)
    observations, hourly, daily = map(warehouse.read, schemas.WEATHER_TABLES)
    assert_rows(
        observations.select("valid_date", "valid_time", "wind_direction"),
        [(date(2024, 7, 1), "05:00:00", "22.50")],
    )
    assert_rows(hourly.select("model", "wind_direction"), [("A", 90.0)])
    assert_rows(
        daily.select("model", "forecast_taken", "min_temperature"), [("B", at(2), 3.0)]
    )
    assert warehouse.read(IMPORTED_LINES).count() == 3
    reasons = [
        "unknown_table",
        "not_a_json_object",
        "bad_date",
        "bad_time",
        "bad_value",
    ]
    reasons += ["not_a_json_object", "bad_date"]
    assert_rows(
        warehouse.read(REJECTED_LINES).select("line_id", "reason"),
        enumerate(reasons, start=3),
    )
