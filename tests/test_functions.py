"""Tests for column expressions."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from skyledger.functions import clock, geo, measures, parsing, wind
from tests.builders import at, make_df


def evaluate(spark, func, values, data_type="string"):
    df = make_df(spark, {"value": data_type}, [(value,) for value in values])
    return [result for (result,) in df.select(func(F.col("value"))).collect()]


def assert_maps(spark, func, expected, data_type="string"):
    assert dict(zip(expected, evaluate(spark, func, expected, data_type))) == expected


def test_wall_clock_drops_offsets_and_returns_null_for_invalid_input(spark):
    local_ts = datetime(2024, 10, 6, 2, 30)
    valid = [
        "2024-10-06T02:30",
        "2024-10-06T02:30Z",
        "2024-10-06 02:30:00",
        "2024-10-06T02:30-05:00",
    ]
    invalid = [
        "soon",
        "",
        "2024",
        "2024-10",
        "2024-13-45T25:00",
        "2023-02-29",
        "1728181800",
        "02:30:00",
        None,
    ]
    expected = dict.fromkeys(valid, local_ts) | dict.fromkeys(invalid)
    expected |= {
        "2024-10-06": datetime(2024, 10, 6),
        "2024-10-06T02:30:00.5Z": local_ts.replace(microsecond=500000),
    }
    assert_maps(spark, parsing.wall_clock, expected)


def test_utc_time_applies_offsets(spark):
    expected = {
        "2024-07-01T01:00:00+01:00": at(0),
        "2024-07-01T01:00:00+00:00": at(1),
        "2024-07-01T01:00-03:30": at(4.5),
        "2024-07-01T01:00+0530": at(-4.5),
        "2024-07-01T01:00+02": at(-1),
        "2024-07-01T01:00Z": at(1),
        "2024-07-01": at(0),
        "pending": None,
    }
    assert_maps(spark, parsing.utc_time, expected)


def test_day_first_time(spark):
    expected = {
        "01/07/2024 02:00:00": at(2),
        "31/06/2024 02:00:00": None,
        "2024-07-01 02:00:00": None,
    }
    assert_maps(spark, parsing.day_first_time, expected)


def test_measure_distinguishes_missing_from_invalid(spark):
    assert_maps(
        spark,
        parsing.measure,
        {"1.5": 1.5, "-2": -2.0, "1e2": 100.0, ".5": 0.5, "NaN": None, None: None},
    )
    invalid = ["n/a", "1,5", "--", "", "1d", "0x1p3", "Infinity", "true"]
    assert all(map(math.isnan, evaluate(spark, parsing.measure, invalid)))


def test_plain_decimal(spark):
    invalid = dict.fromkeys(["53,2", "", "1e1", " 5", "5\n", "NaN", "5f"])
    assert_maps(spark, parsing.plain_decimal, {"-0.5": -0.5, "+7": 7.0} | invalid)


def test_is_json_is_strict(spark):
    # Synthetic JSON, intentionally malformed for this test.
    malformed = [
        "",
        " ",
        None,
        "{oops",
        '{"a": 1} x',
        '{"a": 1}}',
        "{'a': 1}",
        '{"a": NaN}',
        "[1,]",
        "<html>",
    ]
    malformed += ['{},"x":1', "1,2", '1],"x":[2', '1,"x"]}']
    valid = ["{}", " [1] ", "null", "3", '{"a": 1, "a": 2}']
    expected = dict.fromkeys(malformed, False) | dict.fromkeys(valid, True)
    assert_maps(spark, lambda _: parsing.is_json("value"), expected)


def test_floor_and_ceil_to_hour(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999)
    floors = {at(2): at(2), at(2.99): at(2), pre_epoch: datetime(1969, 12, 31, 23)}
    ceilings = {
        at(2): at(2),
        at(2) + clock.MICROSECOND: at(3),
        pre_epoch: datetime(1970, 1, 1),
    }
    assert_maps(
        spark, lambda value: clock.floor_to(value, clock.HOUR), floors, "timestamp_ntz"
    )
    assert_maps(
        spark, lambda value: clock.ceil_to(value, clock.HOUR), ceilings, "timestamp_ntz"
    )


def test_sector_parses_compass_points_degrees_and_calm(spark):
    expected = {
        " wsw ": "WSW",
        "calm": "CALM",
        "0": "N",
        "360": "N",
        "11.25": "NNE",
        "11.2": "N",
        "348.75": "N",
    }
    assert_maps(
        spark, wind.sector, expected | dict.fromkeys(["361", "-1", "north", "", None])
    )


@pytest.mark.parametrize(
    ("bearings", "mean"),
    [
        ([350, 10], 0),
        ([80, 100, None], 90),
        ([0, 180], None),
        ([359.9999], 0),
        ([None], None),
    ],
)
def test_mean_bearing(spark, bearings, mean):
    assert evaluate(spark, wind.mean_bearing, bearings, "double") == [mean]


@pytest.mark.parametrize(
    ("values", "total"), [([0.1] * 10, 1.0), ([1e30, None], 1e30), ([None], None)]
)
def test_repeatable_sum(spark, values, total):
    assert evaluate(spark, measures.repeatable_sum, values, "double") == [total]


def test_sorted_median(spark):
    assert evaluate(
        spark, measures.sorted_median, [[4], [1, 2, 9], [1, 2, 4, 9]], "array<double>"
    ) == [4, 2, 3]


@pytest.mark.parametrize(
    ("leg", "degrees", "heading"),
    [((0, 179.5, 0, -179.5), 1, 90), ((89, 0, 89, 180), 2, 0), ((1, 5, 0, 5), 1, 180)],
)
def test_distance_and_heading_across_antimeridian_and_pole(
    spark, leg, degrees, heading
):
    coords = [F.lit(float(value)) for value in leg]
    result = (
        spark.range(1).select(geo.distance_km(*coords), geo.heading(*coords)).first()
    )
    assert tuple(result) == pytest.approx(
        (math.radians(degrees) * geo.EARTH_RADIUS_KM, heading), abs=1e-6
    )
