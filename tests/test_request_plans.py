"""Tests for the request plans used by collectors."""

import pytest

from skyledger.plans.coverage import find_overdue_requests, check_request_coverage
from skyledger.plans.requests import plan_forecast_requests, plan_observation_requests
from skyledger.plans.settings import validate_location_settings
from skyledger.plans.sharing import group_cities_by_shared_gauges
from skyledger.schemas import ENDPOINTS
from tests.builders import (
    at,
    city,
    make_endpoint_rows,
    make_df,
    make_gauge_response,
    locations,
    responses,
)
from tests.comparison import assert_rows


@pytest.fixture
def endpoints(spark):
    return make_df(spark, ENDPOINTS, make_endpoint_rows())


@pytest.mark.parametrize(
    "timesteps", [["weekly"], ["hourly", "Daily"], [], "observation"]
)
def test_invalid_timesteps_are_rejected(spark, endpoints, timesteps):
    with pytest.raises(ValueError, match="Timesteps"):
        plan_forecast_requests(locations(spark), endpoints, timesteps)


def test_forecast_requests_omit_missing_settings(spark, endpoints):
    plan = plan_forecast_requests(
        locations(spark, city("Alder", latitude="51,5")), endpoints, "hourly"
    )
    hourly_param = "hourly=temperature_2m,precipitation_probability,rain,wind_speed_10m,wind_direction_10m"
    open_meteo_params = ["forecast_days=2", hourly_param, "latitude=51,5"]
    met_office_params = [
        "excludeParameterMetadata=true",
        "includeLocationName=true",
        "latitude=51,5",
    ]
    expected = [
        (None, ["details=true", "metric=true"]),
        ("https://MetOffice.example/hourly", met_office_params),
        ("https://OpenMeteo-ECMWF.example/", [*open_meteo_params, "models=ecmwf_ifs"]),
        (
            "https://OpenMeteo-GFSHRRR.example/",
            [*open_meteo_params, "models=gfs_seamless"],
        ),
    ]
    assert_rows(plan.select("url", "params"), expected)


def test_gauge_requests_are_routed_by_exact_country_match(spark, endpoints):
    cities = [
        city("Alder", ["007", None, "007"], geohash="g1"),
        city("Birch", ["2%s"], "Wales"),
        city("Cedar", ["3_"], "Scotland"),
        city("Damson", ["4"], "England "),
    ]
    expected = [
        ("Alder", 0, "https://MetOffice.example/g1"),
        ("Alder", 1, "https://DEFRA.example/007/readings"),
        ("Alder", 3, "https://DEFRA.example/007/readings"),
        ("Birch", 1, "https://NRW.example/?location=2%s&parameter=10100"),
        ("Cedar", 1, "https://SEPA.example/3_?all=true"),
        *((name, 0, None) for name in ("Birch", "Cedar", "Damson")),
    ]
    assert_rows(
        plan_observation_requests(locations(spark, *cities), endpoints).select(
            "city", "entry_no", "url"
        ),
        expected,
    )


def test_coverage_classifies_request_outcomes(spark, endpoints):
    landed = [
        make_gauge_response("ok", []),
        make_gauge_response("late", [], attempt=2),
        make_gauge_response("stray", []),
    ]
    cities = locations(
        spark, city("Alder", ["ok", "ok", "late", "lost"]), city("Unvisited", ["ok"])
    )
    coverage = check_request_coverage(
        responses(spark, *landed, *landed), cities, endpoints
    )
    expected = [
        ("ok", "answered", 1),
        ("late", "failed", 1),
        ("lost", "missing", 0),
        ("stray", "unplanned", 1),
    ]
    assert_rows(
        coverage.select("station_id", "outcome", "attempts"),
        expected + [(None, "missing", 0)] * 9,
    )


def test_requests_without_recent_successful_response_are_overdue(spark, endpoints):
    landed = [
        make_gauge_response("old", [], run_ts=at(1)),
        make_gauge_response("old", [], run_ts=at(2), status=503),
        make_gauge_response("fresh", [], run_ts=at(2)),
        make_gauge_response("fresh", [], run_ts=at(2.5), status=503),
        make_gauge_response("stray", [], run_ts=at(1)),
    ]
    cities = locations(spark, city("Alder", ["old", "old", "fresh", "never"]))
    overdue = find_overdue_requests(
        responses(spark, *landed), cities, endpoints, at(2), at(3)
    ).filter("feed = 'rainfall'")
    assert_rows(
        overdue.select("station_id", "last_answered"), [("old", at(1)), ("never", None)]
    )


def test_validation_reports_invalid_location_settings(spark):
    valid_settings = {
        "latitude": "-90",
        "longitude": "180",
        "locationkey": "1",
        "geohash": "g",
    }
    cities = [
        city("Sound", ["1", None, None], **valid_settings),
        city(
            "Misplaced",
            ["1", "1"],
            **valid_settings | {"latitude": "51,5", "longitude": "181"}
        ),
        city(
            "Bare",
            [None],
            "england",
            **valid_settings | {"locationkey": " ", "geohash": None}
        ),
    ]
    expected = [
        ("Misplaced", "bad_latitude", "51,5"),
        ("Misplaced", "bad_longitude", "181"),
        ("Misplaced", "repeated_gauge", "1,1"),
        ("Bare", "no_locationkey", " "),
        ("Bare", "no_geohash", None),
        ("Bare", "no_gauge_network", "england"),
        ("Bare", "no_gauges", None),
    ]
    assert_rows(validate_location_settings(locations(spark, *cities)), expected)


def test_shared_gauge_groups_are_transitive_but_do_not_span_networks(spark):
    linked_cities = [
        city("b", ["1"]),
        city("Z", ["1", "2", "2"]),
        city("a", ["2", "3", None]),
    ]
    groups = group_cities_by_shared_gauges(
        locations(
            spark,
            *linked_cities,
            city("Welsh", ["1"], "Wales"),
            city("Abroad", ["1"], None)
        )
    )
    expected = [
        *((row["city"], "Z", 3, 3) for row in linked_cities),
        ("Welsh", "Welsh", 1, 1),
        ("Abroad", "Abroad", 1, 0),
    ]
    assert_rows(groups, expected)
