"""Tests for provider, payload and gauge monitoring, using small inputs with hand-computed results."""

from datetime import timedelta

from skyledger.monitoring.gauges import audit_gauge_order, compare_gauges_to_peers
from skyledger.monitoring.payloads import profile_payload_fields, count_unchanged_polls
from skyledger.monitoring.providers import detect_provider_outages, audit_run_times
from skyledger.monitoring.quality import check_forecast_freshness
from skyledger.schemas import HOURLY_FORECAST
from tests.builders import (
    RUN_TS,
    at,
    city,
    forecast,
    make_gauge_response,
    locations,
    make_response,
    responses,
    stored,
)
from tests.comparison import assert_rows


def test_outage_requires_two_consecutive_failures_and_can_be_ongoing(spark):
    statuses = [500, 200, 500, None, 404, 200, 200, 500, 500]
    polls = (
        make_response("daily", "MetOffice", "", run_ts=at(hour), status=code)
        for hour, code in enumerate(statuses)
    )
    outages = detect_provider_outages(responses(spark, *polls)).select(
        "first_run", "last_run", "failed_runs", "recovered_at"
    )
    assert_rows(outages, [(at(2), at(4), 3, at(5)), (at(7), at(8), 2, None)])


def test_only_failed_forecast_attempts_add_retry_delay(spark):
    attempts = [
        make_response(
            "hourly", "MetOffice", None, attempt=n, status=None, elapsed_ms=100
        )
        for n in range(1, 6)
    ]
    landed = responses(
        spark,
        *attempts,
        *attempts,
        make_gauge_response("1", [], status=500, city="Birch"),
    )
    assert_rows(
        audit_run_times(landed, limit=timedelta(seconds=50)),
        [(RUN_TS, 2, 2, 6, 50_500, True, 1)],
    )


def test_null_body_does_not_reset_unchanged_poll_streak(spark):
    bodies = ["a", "a", None, "a", "a ", "a"]
    polls = responses(
        spark,
        *(
            make_response("daily", "MetOffice", body, run_ts=at(n))
            for n, body in enumerate(bodies)
        ),
    )
    assert_rows(
        count_unchanged_polls(polls), [("Alder", "daily", "MetOffice", 5, 2, 2, 3)]
    )


def test_payload_profile_lists_all_paths_and_types_in_valid_objects_and_arrays(spark):
    mixed_types = '{"a": [{"b": -1e3}, {"b": "1", "c": null}, [true, 2, 2, "x"], 5], "empty": {}, "twice": 1, "twice": "x"}'
    edge_cases = (
        r'{"10m \"[0,0]\":" : "\\", "say": "\"k\": {7", "":"", "\u00e9": '
        + "[" * 40
        + "false"
        + "]" * 40
        + "}"
    )
    # Synthetic bodies that are deliberately empty, scalar or malformed.
    invalid_bodies = [
        None,
        "",
        "7",
        '"text"',
        "[NaN]",
        "{} {}",
        '{"cut": ',
        '{"a":1},"b":2',
    ]
    bodies = [mixed_types, edge_cases, "[]", ' {"twice": 0.5}', *invalid_bodies]
    polls = [
        make_response("daily", "MetOffice", body, run_ts=at(hour))
        for hour, body in enumerate(bodies)
    ]
    paths_by_type = {
        "number": ["$.a[].b", "$.a[][]", "$.a[]"],
        "string": ["$.a[].b", "$.a[][]", "$.twice", '$.10m "[0,0]":', "$.say", "$."],
        "boolean": ["$.a[][]", "$.é" + "[]" * 40],
        "null": ["$.a[].c"],
    }
    expected = [
        (json_type, path, 1, 0.25)
        for json_type, paths in paths_by_type.items()
        for path in paths
    ]
    profile = profile_payload_fields(responses(spark, *polls, polls[0])).select(
        "json_type", "field_path", "bodies", "share"
    )
    assert_rows(profile, [*expected, ("number", "$.twice", 2, 0.5)])


def test_descending_readings_are_stale_only_for_long_lists(spark):
    def make_sepa_response(station_id, hours):
        readings = [{"Timestamp": f"{at(hour):%d/%m/%Y %H:%M:%S}"} for hour in hours]
        return make_response("rainfall", "SEPA", readings, station_id=station_id)

    landed = responses(
        spark,
        make_sepa_response("sound", [1, 2, 2]),
        make_sepa_response("short", [3, 2, 1]),
        make_sepa_response("long", range(6, 0, -1)),
    )
    expected = [("sound", 1, 0, 0, 0), ("short", 1, 1, 0, 0), ("long", 1, 1, 1, 120)]
    assert_rows(audit_gauge_order(landed).drop("provider"), expected)


def test_each_gauge_is_compared_with_peer_median(spark):
    readings = {"blocked": [0, 0], "low": [2, 9], "high": [3], "flooded": [30]}
    landed = responses(
        spark,
        *(make_gauge_response(*gauge, city="Elsewhere") for gauge in readings.items()),
    )
    actual = compare_gauges_to_peers(
        landed, locations(spark, city("Alder", [*readings, "low"]))
    )
    expected = [
        ("blocked", 1, 0.0, 3.0, True),
        ("low", 1, 2.0, 3.0, False),
        ("high", 1, 3.0, 2.0, False),
        ("flooded", 1, 30.0, 2.0, True),
    ]
    assert_rows(actual.drop("city"), expected)


def test_model_without_forecasts_is_stale(spark):
    rows = (
        forecast(9, 0),
        forecast(9, 6),
        forecast(9, 5, "AccuWeather"),
        forecast(9, 6, city="Unconfigured"),
    )
    tables = {HOURLY_FORECAST: stored(spark, HOURLY_FORECAST, *rows)}
    freshness = check_forecast_freshness(
        tables, locations(spark, city("Alder")), at(30)
    ).select("age_hours", "stale")
    assert_rows(freshness, [(24, False), (25, True), (None, True), (None, True)])
