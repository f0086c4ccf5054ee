"""Tests that large tables are not shuffled or sorted unnecessarily."""

import pytest
from pyspark.sql import functions as F

from skyledger.maintenance.cleanup import deduplicate_rows
from skyledger.reports.vintages import check_daily_hourly_consistency
from skyledger.schemas import (
    DAILY_FORECAST,
    GAUGE_READINGS,
    HOURLY_FORECAST,
    OBSERVATIONS,
)
from skyledger.sources.landing import stream_landed
from skyledger.streaming import forecasts
from skyledger.streaming.sink import run_available_now
from skyledger.verification.temperature import build_scorecard
from tests.builders import at, forecast, make_df, assign_ids, observed, stored
from tests.comparison import assert_rows


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_scorecard_shuffles_each_join_side_once(spark, plan):
    observations = stored(
        spark, OBSERVATIONS, *(observed(hour, temperature=10.0) for hour in range(20))
    )
    hourly = [
        forecast(19, 0, temperature=50.0),
        forecast(19, 0, temperature=12.0),
        forecast(20, 0, temperature=9.0),
    ]
    daily = [
        forecast(hour, 0, min_temperature=min_temp)
        for hour, min_temp in ((0, 1.0), (0, 7.0), (24, 3.0))
    ]
    scores = build_scorecard(
        stored(spark, HOURLY_FORECAST, *hourly),
        stored(spark, DAILY_FORECAST, *daily),
        observations,
    )
    assert plan(scores).count("Exchange hashpartitioning(city") == 4
    assert_rows(
        scores,
        [
            ("hourly", "MetOffice", 19, 1, 2.0, 2.0),
            ("min", "MetOffice", 0, 1, -3.0, 3.0),
        ],
    )


def test_scorecard_pushes_down_latest_observed_date_filter(spark, tmp_path, capsys):
    observations = stored(
        spark, OBSERVATIONS, *(observed(hour, temperature=10.0) for hour in range(20))
    )
    daily = [forecast(hour, 0, min_temperature=7.0) for hour in (0, 24)]
    stored(spark, DAILY_FORECAST, *daily).write.parquet(path := str(tmp_path / "daily"))
    scores = build_scorecard(
        stored(spark, HOURLY_FORECAST), spark.read.parquet(path), observations
    )
    scores.explain("formatted")
    assert "LessThanOrEqual(valid_date,2024-07-01)" in capsys.readouterr().out
    assert_rows(scores, [("min", "MetOffice", 0, 1, -3.0, 3.0)])


def test_scorecard_handles_missing_duplicate_and_far_future_observations(spark):
    hourly = stored(spark, HOURLY_FORECAST, forecast(5, 0, temperature=12.0))
    daily = stored(spark, DAILY_FORECAST, forecast(0, 0, min_temperature=7.0))
    null_time_rows = [
        observed(5) | {"valid_date": None},
        observed(5) | {"valid_time": None},
    ]
    for rows in ([], null_time_rows):
        assert build_scorecard(
            hourly, daily, stored(spark, OBSERVATIONS, *rows)
        ).isEmpty()
    rows = stored(
        spark,
        OBSERVATIONS,
        *null_time_rows,
        observed(9, None),
        *[observed(5, id=9, temperature=10.0)] * 2,
    )
    far_future = rows.withColumn("valid_date", F.date_add("valid_date", 3_000_000))
    assert_rows(
        build_scorecard(hourly, daily, rows.union(far_future)),
        [("hourly", "MetOffice", 5, 1, 2.0, 2.0)],
    )


def test_compaction_keeps_same_day_rows_in_one_partition(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    hourly = [forecast(hour, 0, temperature=float(hour)) for hour in range(24)]
    deduplicated = deduplicate_rows(
        HOURLY_FORECAST, stored(spark, HOURLY_FORECAST, *hourly, *hourly)
    )
    rows = deduplicated.select(
        "id", "copies", F.spark_partition_id().alias("task")
    ).collect()
    assert_rows([row[:2] for row in rows], [(row_id, 2) for row_id in range(1, 25)])
    assert len({row.task for row in rows}) == 1


def test_streaming_scores_shuffle_each_join_side_once(spark, plan):
    entries = assign_ids(
        [
            forecast(1, 0, temperature=9.0),
            forecast(1, 0, temperature=7.0),
            observed(1, temperature=5.0),
        ]
    )
    scores = forecasts._compute_daily_scores(
        make_df(spark, forecasts.TEMPERATURE_LOG.columns, entries)
    )
    assert plan(scores).count("Exchange ") == 3
    assert_rows(scores, [("Alder", "MetOffice", at(0).date(), 1, 2.0, 2.0)])


def test_city_hash_collision_does_not_drop_or_duplicate_scores(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(forecasts, "BROADCAST_ROWS", 1)
    landing_dir = str(tmp_path / "landing")
    columns = forecasts.TEMPERATURE_LOG.columns
    for name in ("Alder", "Birch"):
        entries = assign_ids(
            [
                forecast(1, 0, city=name, temperature=7.0),
                observed(1, name, temperature=5.0),
            ]
        )
        make_df(spark, columns, entries).write.mode("append").parquet(landing_dir)
        stream = stream_landed(spark, landing_dir, columns, "parquet")
        run_available_now(
            forecasts.forecast_scores_writer(
                stream, stream.filter("model is null"), warehouse
            )
        )
    assert_rows(
        warehouse.read(forecasts.FORECAST_SCORES).select("city", "mae"),
        [("Alder", 2.0), ("Birch", 2.0)],
    )


def test_hourly_forecasts_are_deduplicated_aggregated_and_joined_in_one_shuffle(
    spark, plan
):
    hourly = [
        forecast(hour, 0, temperature=float(hour), rain_volume=rain)
        for rain in (9.0, 0.5)
        for hour in range(24)
    ]
    daily = stored(spark, DAILY_FORECAST, forecast(0, 0))
    report = check_daily_hourly_consistency(
        stored(spark, HOURLY_FORECAST, *hourly), daily
    )
    assert plan(report).count("Exchange ") == 2
    assert_rows(
        report.select("hourly_min", "hourly_max", "hourly_rain"), [(0.0, 23.0, 12.0)]
    )
