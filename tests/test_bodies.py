"""Tests for decoding and validating response bodies. All bodies, including the malformed ones, are synthetic."""

from datetime import date

import pytest

from skyledger import schemas
from skyledger.ingest.attempts import successful_responses
from skyledger.ingest.bodies import decode_bodies, validate_requests
from skyledger.ingest.forecasts import (
    build_daily_rows,
    build_harmonised_hourly_rows,
    build_hourly_rows,
)
from skyledger.ingest.gauges import (
    extract_valid_readings,
    extract_reading_lists,
    station_rain_stats,
)
from skyledger.ingest.observations import (
    get_latest_observations,
    build_observation_rows,
)
from tests.builders import (
    RUN_TS,
    at,
    city,
    make_endpoint_rows,
    make_df,
    make_gauge_response,
    locations,
    make_met_office_body,
    make_response,
    responses,
)
from tests.comparison import assert_rows

FIRST, SECOND = date(2024, 7, 1), date(2024, 7, 2)
NOON = "2024-07-01T12:00"
ECMWF = "OpenMeteo-ECMWF"


def run_validation(spark, *rows):
    return validate_requests(responses(spark, *rows))


def hourly(spark, provider, body):
    df = build_hourly_rows(
        run_validation(spark, make_response("hourly", provider, body))
    )
    return df.select("record_no", "valid_date", "valid_time", *schemas.HOURLY_MEASURES)


def daily(spark, provider, body):
    return build_daily_rows(
        run_validation(spark, make_response("daily", provider, body))
    ).select("valid_date", *schemas.DAILY_MEASURES)


def test_accuweather_hourly_preserves_local_time_and_parses_quoted_numbers(spark):
    body = [
        {
            "DateTime": "2024-07-01T00:00:00+01:00",
            "Temperature": {"Value": 14.5},
            "Wind": {"Speed": {"Value": 9.3}, "Direction": {"Degrees": 225}},
            "RainProbability": 40,
            "Rain": {"Value": 0.2},
        },
        {
            "DateTime": "2024-07-01T00:00:00+00:00",
            "Temperature": {"Value": "13"},
            "Wind": None,
            "Rain": {"VALUE": 1},
        },
        {"DateTime": None, "RainProbability": "NaN", "Rain": {"Value": 0}},
    ]
    expected = [
        (0, FIRST, "00:00:00", 14.5, 9.3, 225.0, 40.0, 0.2),
        (1, FIRST, "00:00:00", 13.0, None, None, None, None),
        (2, None, None, None, None, None, None, 0.0),
    ]
    assert_rows(hourly(spark, "AccuWeather", body), expected)


def test_accuweather_daily_uses_daytime_wind_and_rain(spark):
    record = {
        "Date": "2024-07-01T07:00:00+01:00",
        "Temperature": {"Minimum": {"Value": 11}, "Maximum": {"Value": 21.5}},
        "Day": {
            "Wind": {"Speed": {"Value": 13}, "Direction": {"Degrees": 270}},
            "RainProbability": 25,
            "Rain": {"Value": 1.5},
        },
        "Night": {"RainProbability": 90, "Rain": {"Value": 8}},
    }
    assert_rows(
        daily(spark, "AccuWeather", {"DailyForecasts": [record]}),
        [(FIRST, 11, 21.5, 13, 270, 25, 1.5)],
    )


def test_open_meteo_hourly_zips_arrays_and_tolerates_missing_and_unknown_fields(spark):
    arrays = {
        "time": ["2024-07-01T23:00", "2024-07-02T00:00"],
        "temperature_2m": [15.1, 14.2],
        "wind_speed_10m": [8, 6.5],
        "wind_direction_10m": [180, 190],
        "precipitation_probability": [10, None],
        "snow_depth": [0],
    }
    expected = [
        (0, FIRST, "23:00:00", 15.1, 8, 180, 10, None),
        (1, SECOND, "00:00:00", 14.2, 6.5, 190, None, None),
    ]
    assert_rows(hourly(spark, ECMWF, {"hourly": arrays}), expected)


def test_open_meteo_daily(spark):
    arrays = {
        "time": ["2024-07-01"],
        "temperature_2m_min": [-1.5],
        "temperature_2m_max": [19],
        "wind_speed_10m_max": [22],
        "wind_direction_10m_dominant": [200],
        "precipitation_probability_max": ["65"],
        "rain_sum": [3.2],
    }
    assert_rows(
        daily(spark, "OpenMeteo-GFSHRRR", {"daily": arrays}),
        [(FIRST, -1.5, 19, 22, 200, 65, 3.2)],
    )


def test_met_office_hourly_reads_only_first_feature(spark):
    measures = {
        "screenTemperature": 18.2,
        "windSpeed10m": 4.1,
        "windDirectionFrom10m": 240,
        "probOfPrecipitation": 12,
    }
    body = make_met_office_body(
        {"time": "2024-07-01T13:00Z", "totalPrecipAmount": 0.1} | measures
    )
    body["features"] += make_met_office_body(
        {"time": "never", "screenTemperature": "hot"}
    )["features"]
    assert_rows(
        hourly(spark, "MetOffice", body),
        [(0, FIRST, "13:00:00", 18.2, 4.1, 240, 12, 0.1)],
    )


def test_met_office_daily_uses_numeric_max_of_day_and_night_probability(spark):
    def make_record(day, day_prob, night_prob):
        return {
            "time": f"2024-07-0{day}T00:00Z",
            "nightMinScreenTemperature": 10,
            "dayMaxScreenTemperature": 20,
            "midday10MWindSpeed": 5,
            "midday10MWindDirection": 250,
            "dayProbabilityOfPrecipitation": day_prob,
            "nightProbabilityOfPrecipitation": night_prob,
        }

    body = make_met_office_body(
        make_record(1, "NaN", 30), make_record(2, "70", "9"), make_record(3, None, None)
    )
    expected = [
        (date(2024, 7, day), 10, 20, 5, 250, prob, None)
        for day, prob in ((1, 30), (2, 70), (3, None))
    ]
    assert_rows(daily(spark, "MetOffice", body), expected)


def test_harmonised_rows_disambiguate_repeated_local_hour_and_convert_wind_speed(spark):
    times = ["2024-07-01T13:30:00+01:00", "2024-07-01T13:30:00+00:00", None]
    accuweather = [
        {"DateTime": time, "Wind": {"Speed": {"Value": 36}}} for time in times
    ]
    met_office = make_met_office_body({"time": "2024-07-01T15:00Z", "windSpeed10m": 36})
    response_rows = make_response("hourly", "AccuWeather", accuweather), make_response(
        "hourly", "MetOffice", met_office
    )
    df = build_harmonised_hourly_rows(
        run_validation(spark, *response_rows),
        make_df(spark, schemas.ENDPOINTS, make_endpoint_rows()),
    )
    expected = [(at(12.5), -1, 10.0), (at(13.5), 0, 10.0), (at(15), 2, 36.0)]
    assert_rows(df.select("valid_utc", "lead_hours", "wind_speed_ms"), expected)


def test_keeps_first_successful_attempt_and_removes_duplicates(spark):
    statuses = [500, None, 200, 200]
    attempts = [
        make_response("hourly", ECMWF, f"try {n}", attempt=n, status=code)
        for n, code in enumerate(statuses, 1)
    ]
    assert_rows(
        successful_responses(responses(spark, *attempts, *attempts)).select(
            "attempt", "body"
        ),
        [(3, "try 3")],
    )


VALID_BODY = {"hourly": {"time": [NOON]}}
VALIDATION_CASES = {
    "unknown feed": (
        "unknown_feed",
        [make_response("weekly", ECMWF, VALID_BODY, status=500)],
    ),
    "miscased provider": (
        "unknown_feed",
        [make_response("hourly", ECMWF.lower(), VALID_BODY)],
    ),
    "other status": (
        "no_success",
        [make_response("hourly", ECMWF, VALID_BODY, status=203)],
    ),
    "transport error": (
        "no_success",
        [make_response("hourly", ECMWF, None, status=None)],
    ),
    "sixth forecast try": (
        "no_success",
        [make_response("hourly", ECMWF, VALID_BODY, attempt=6)],
    ),
    "second gauge try": ("no_success", [make_gauge_response("1", [0], attempt=2)]),
    "fifth forecast try": (
        None,
        [make_response("hourly", ECMWF, VALID_BODY, attempt=5)],
    ),
    "null first answer": (
        "malformed_json",
        [
            make_response("hourly", ECMWF, None),
            make_response("hourly", ECMWF, VALID_BODY, attempt=2),
        ],
    ),
    "empty body": ("malformed_json", [make_response("hourly", ECMWF, "")]),
    "cut off": (
        "malformed_json",
        [make_response("hourly", ECMWF, '{"hourly": {"time": ["2024-07-01T12:00"]}')],
    ),
    "trailing text": (
        "malformed_json",
        [make_response("observation", "MetOffice", "[{}] and more")],
    ),
    "further member": (
        "malformed_json",
        [make_response("rainfall", "DEFRA", '{"items":[{"value":1}]},"x":1')],
    ),
    "further element": (
        "malformed_json",
        [make_response("observation", "MetOffice", "[{}],[{}]")],
    ),
    "closed too often": (
        "malformed_json",
        [make_response("observation", "MetOffice", '[{}],[{}]],"x":[[{}]')],
    ),
    "bare NaN": (
        "malformed_json",
        [make_response("observation", "MetOffice", '[{"other": NaN}]')],
    ),
    "repeated key": (
        None,
        [make_response("rainfall", "DEFRA", '{"m":1,"m":2,"items":[{"value":"1"}]}')],
    ),
    "repeated record key": (
        None,
        [make_response("rainfall", "SEPA", '[{"Value":"1","Q":1,"Q":2}]')],
    ),
    "repeated key, odd record": (
        None,
        [make_response("observation", "MetOffice", '\n [7,{"Q":1,"Q":2}]')],
    ),
    "list in a string": (
        "no_records",
        [make_response("rainfall", "DEFRA", {"items": '[{"value":1}]'})],
    ),
    "record in a string": (
        "bad_value",
        [make_response("rainfall", "DEFRA", {"items": ['{"value":1}']})],
    ),
    "short date": (
        "bad_time",
        [make_response("hourly", ECMWF, {"hourly": {"time": ["2024-1-2 3"]}})],
    ),
    "short time": (
        "bad_time",
        [make_response("hourly", ECMWF, {"hourly": {"time": ["2024-10-26T2:0:0"]}})],
    ),
    "many zones": (
        "bad_time",
        [
            make_response(
                "hourly", ECMWF, {"hourly": {"time": ["ZZ2024-10-26T22:00ZZ"]}}
            )
        ],
    ),
    "json null": ("no_records", [make_response("hourly", ECMWF, "null")]),
    "no features": (
        "no_records",
        [make_response("daily", "MetOffice", {"features": []})],
    ),
    "object for array": (
        "no_records",
        [make_response("hourly", "AccuWeather", {"DateTime": NOON})],
    ),
    "array for object": ("no_records", [make_response("hourly", ECMWF, [VALID_BODY])]),
    "short array": (
        "ragged_arrays",
        [make_response("hourly", ECMWF, {"hourly": {"time": ["soon"], "rain": []}})],
    ),
    "bad time first": (
        "bad_time",
        [
            make_response(
                "hourly", ECMWF, {"hourly": {"time": ["soon"], "rain": ["--"]}}
            )
        ],
    ),
    "comma": (
        "bad_value",
        [make_response("hourly", ECMWF, {"hourly": {"time": [NOON], "rain": ["1,5"]}})],
    ),
    "boolean": (
        "bad_value",
        [make_response("hourly", "AccuWeather", [{"RainProbability": True}])],
    ),
    "overflow": (
        "bad_value",
        [make_response("hourly", "AccuWeather", '[{"RainProbability": -1e999}, {}]')],
    ),
    "bad night": (
        "bad_value",
        [
            make_response(
                "daily",
                "MetOffice",
                make_met_office_body({"nightProbabilityOfPrecipitation": "n/a"}),
            )
        ],
    ),
    "bad older observation": (
        None,
        [make_response("observation", "MetOffice", [{"datetime": "soon"}, {}])],
    ),
    "bad last observation": (
        "bad_value",
        [make_response("observation", "MetOffice", [{}, {"wind_speed": "n/a"}])],
    ),
    "bad older reading": (None, [make_gauge_response("1", ["n/a", 0, 0, 0, 0])]),
    "null reading": ("bad_value", [make_gauge_response("1", [0, None, 0, 0, 0])]),
    "NaN reading": ("bad_value", [make_gauge_response("1", ["NaN"])]),
    "bad reading time": (
        None,
        [make_response("rainfall", "SEPA", [{"Timestamp": "soon", "Value": "1"}])],
    ),
}


def test_station_stats_use_last_four_readings_for_each_provider(spark):
    requests = run_validation(
        spark,
        make_gauge_response("england", [9, 0, 0.5, 1, 0.5]),
        make_response(
            "rainfall",
            "NRW",
            {"parameterReadings": [{"value": 2}, {"value": -3}]},
            station_id="wales",
        ),
        make_response(
            "rainfall",
            "SEPA",
            [{"Value": v} for v in ("n/a", "0.25", 0.75, "0", "2")],
            station_id="scotland",
        ),
    )
    expected = [
        ("england", 4, 1, 0, 0.5),
        ("wales", 2, 2, -3, -0.5),
        ("scotland", 4, 2, 0, 0.75),
    ]
    assert_rows(
        station_rain_stats(requests).drop("run_ts", "city", "provider"), expected
    )


def test_observations_use_last_record_and_mean_of_listed_station_means(spark):
    body = [
        {
            "datetime": "2024-07-01T12:00:00Z",
            "temperature": 18,
            "wind_speed": 4,
            "wind_direction": "W",
        },
        {
            "datetime": "2024-07-01T11:00:00Z",
            "temperature": 17.5,
            "wind_speed": 3.6,
            "wind_direction": "SSW",
        },
    ]
    gauges = {"007": [0, 0.5, 1, 0.5], "7": [2, 3], "broken": ["n/a"], "unlisted": [99]}
    cities = [
        city("Plain", ["007", "7", "broken", None]),
        city("Twice", ["007", "007", "007", "7"]),
        city("Abroad", ["007"], "england"),
        city("Welsh", ["007"], "Wales"),
        city("Unobserved", ["007"]),
    ]
    rows = [
        make_gauge_response(*gauge, city=row["city"])
        for row in cities
        for gauge in gauges.items()
    ]
    rows += [
        make_response("observation", "MetOffice", body, city=row["city"])
        for row in cities[:4]
    ]
    rainfall = {
        "Plain": (3, 0, 1.5),
        "Twice": (3, 0, 1.0),
        "Abroad": (None,) * 3,
        "Welsh": (None,) * 3,
    }
    expected = [
        (RUN_TS, name, FIRST, "11:00:00", 17.5, 3.6, "SSW", *stats)
        for name, stats in rainfall.items()
    ]
    assert_rows(
        build_observation_rows(run_validation(spark, *rows), locations(spark, *cities)),
        expected,
    )


@pytest.mark.parametrize("temperature", ["7", '"7"'])
def test_numeric_wind_direction_preserves_raw_text(spark, temperature):
    body = f'[{{"temperature": {temperature}, "wind_direction" : 90.50}}]'
    df = get_latest_observations(
        run_validation(spark, make_response("observation", "MetOffice", body))
    )
    assert_rows(df.select("temperature", "wind_direction"), [(7.0, "90.50")])


def test_drops_only_invalid_readings(spark):
    items = [
        7,
        None,
        {"dateTime": "soon", "value": 1},
        {"dateTime": "2024-07-01T03:00:00+01:00", "value": 4},
    ]
    bad_values = make_gauge_response("1", ["n/a", -1, None, "0.2"])
    bad_records = make_response("rainfall", "DEFRA", {"items": items}, station_id="2")
    readings = extract_valid_readings(responses(spark, bad_values, bad_records))
    assert_rows(
        readings.drop("provider", "run_ts"), [("1", at(0.75), 0.2), ("2", at(2), 4.0)]
    )


def test_large_body_is_not_truncated(spark):
    stats = station_rain_stats(
        run_validation(spark, make_gauge_response("1", [0] * 50_000 + [1, 2, 3, "6"]))
    )
    assert_rows(stats.select("readings", "avg_rainfall"), [(4, 3.0)])


def test_reading_lists_preserve_positions_from_first_response_for_each_provider(spark):
    nrw_row = make_response(
        "rainfall",
        "NRW",
        {"parameterReadings": [{"value": -2}, {}, {"value": "3"}]},
        station_id="w",
    )
    sepa_row = make_response(
        "rainfall",
        "SEPA",
        [{"Value": v} for v in ("0.25", "1,5", "NaN", 4)],
        station_id="s",
    )
    defra_rows = (
        make_gauge_response("e", [9, 0, "n/a", 1, 0.5]),
        make_gauge_response("e", [7], attempt=2),
        make_gauge_response("none", []),
    )
    result = extract_reading_lists(
        responses(spark, nrw_row, nrw_row, sepa_row, *defra_rows)
    ).select("provider", "readings")
    expected = [
        ("DEFRA", [9.0, 0.0, None, 1.0, 0.5]),
        ("NRW", [-2.0, None, 3.0]),
        ("SEPA", [0.25, None, None, 4.0]),
    ]
    assert_rows(result, expected)


def test_quoted_numbers_use_slow_path_only_when_unexpected_for_provider(spark):
    responses_df = responses(
        spark,
        make_response("rainfall", "SEPA", [{"Value": "1"}]),
        make_gauge_response("1", ["1"]),
    )
    assert_rows(
        decode_bodies(responses_df).select("provider", "is_unusual"),
        [("SEPA", False), ("DEFRA", True)],
    )
