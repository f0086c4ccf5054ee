"""Tests for data loading, the hourly job and backfills."""

from datetime import datetime

import pytest

from skyledger.collection import hourly
from skyledger.schemas import (
    DAILY_FORECAST,
    HOURLY_FORECAST,
    OBSERVATIONS,
    WEATHER_TABLES,
)
from skyledger.sources.landing import land_responses, read_landed
from tests.builders import at, city, locations, make_response, responses, stored
from tests.comparison import assert_rows

NIGHT_RUN = datetime(2024, 7, 2, 1, 1)


@pytest.fixture
def cities(spark):
    return locations(spark, city("Alder", ["007"]))


def test_landing_round_trip_preserves_text_and_timestamp_precision(spark, tmp_path):
    responses_df = responses(
        spark,
        make_response(
            "rainfall",
            "NRW",
            'line\nbreak "quoted" \\ ŵ 🌧',
            city="Tŷ O'Neil",
            station_id="007",
        ),
        make_response("hourly", "MetOffice", "", run_ts=datetime(2024, 10, 6, 2, 30)),
        make_response("hourly", "MetOffice", None, status=None),
    )
    land_responses(responses_df, str(tmp_path))
    assert {path.name for path in tmp_path.glob("run_date=*")} == {
        "run_date=2024-07-01",
        "run_date=2024-10-06",
    }
    assert_rows(
        read_landed(spark, str(tmp_path)).select(responses_df.columns), responses_df
    )
