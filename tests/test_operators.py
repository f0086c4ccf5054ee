"""Tests comparing the generic operators with brute-force results on random data with key skew."""

import math
import random
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR
from skyledger.operators.components import connected_components
from skyledger.operators.joins import join_as_of
from skyledger.operators.nearest import find_nearest_neighbours
from skyledger.operators.ranking import deduplicate_by_max
from skyledger.operators.sequences import merge_periods, find_streaks, with_lag_lead
from skyledger.operators.similarity import find_earlier_neighbours
from tests.builders import at, make_df
from tests.comparison import assert_rows

EVENT_COLUMNS = {"key": "string", "at": "timestamp_ntz", "state": "int"}
VECTOR_COLUMNS = {"label": "string", "day": "int", "vector": "array<double>"}


@pytest.fixture(scope="module")
def series():
    """Return time-ordered events for each key, ranging from many events per time block to a single event."""
    rng = random.Random(1)
    return [
        [
            (key, at(hour), rng.choice([0, 0, 0, 1, None]))
            for hour in sorted(rng.sample(range(600), size))
        ]
        for key, size in {"busy": 400, "quiet": 25, None: 60, "single": 1}.items()
    ]


@pytest.fixture
def events(spark, series):
    return make_df(
        spark, EVENT_COLUMNS, (event for key_events in series for event in key_events)
    )


def test_deduplicate_by_max_preserves_nulls_in_selected_row(spark):
    df = make_df(
        spark,
        EVENT_COLUMNS,
        [("a", at(1), 5), ("a", at(2), None), ("a", at(2), None), (None, at(0), 1)],
    )
    for order_by in (["at"], ["at", "state"]):
        assert_rows(
            deduplicate_by_max(df, ["key"], *order_by),
            [("a", at(2), None), (None, at(0), 1)],
        )


@pytest.mark.parametrize(("before", "after"), [(0, 1), (3, 2)])
def test_lag_and_lead_cross_block_boundaries(events, series, before, after):
    offsets = [*range(-1, -before - 1, -1), *range(1, after + 1)]
    expected = [
        (
            *event,
            *(
                rows[i + offset][1:] if 0 <= i + offset < len(rows) else None
                for offset in offsets
            ),
        )
        for rows in series
        for i, event in enumerate(rows)
    ]
    assert_rows(
        with_lag_lead(events, ["key"], "at", ["state"], before, after), expected
    )


@pytest.mark.parametrize("block_hours", [1, 4, 30, 10_000])
def test_streaks_are_independent_of_block_length(events, series, block_hours):
    expected = []
    for rows in series:
        runs = [list(run) for _, run in groupby(rows, key=lambda event: event[2])]
        for run, next_at in zip(runs, [*(run[0][1] for run in runs[1:]), None]):
            key, first_at, state = run[0]
            expected.append((key, state, first_at, run[-1][1], len(run), next_at))
    assert_rows(
        find_streaks(events, ["key"], "at", "state", block_hours * HOUR), expected
    )


def test_periods_merge_when_overlapping_or_within_gap_threshold(spark):
    intervals = [(0, 20), (4, 5), (10, 10), (22.9, 23), (26, 26), (28, 28), (40, 41)]
    columns = {
        "key": "string",
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
        "parts": "int",
    }
    periods = make_df(
        spark, columns, (("a", at(start), at(end), 1) for start, end in intervals)
    )
    merged = merge_periods(periods, ["key"], 3 * HOUR, F.sum("parts").alias("parts"))
    assert_rows(
        merged,
        [("a", at(0), at(23), 4), ("a", at(26), at(28), 2), ("a", at(40), at(41), 1)],
    )


def test_as_of_join_matches_latest_row_within_tolerance(spark, events, series):
    tolerance = timedelta(hours=6)
    queries = [
        (rows, at(half_hour / 2)) for rows in series for half_hour in range(0, 1200, 3)
    ]
    expected = [
        (rows[0][0], query_ts, recent_states[-1])
        for rows, query_ts in queries
        if (
            recent_states := [
                state
                for _, event_ts, state in rows
                if query_ts - tolerance <= event_ts <= query_ts
            ]
        )
    ]
    query_df = make_df(
        spark, EVENT_COLUMNS, ((rows[0][0], query_ts) for rows, query_ts in queries)
    ).drop("state")
    assert_rows(join_as_of(query_df, events, ["key"], "at", tolerance), expected)


@pytest.mark.parametrize(("kind", "name"), [("bigint", int), ("string", "ŷ{}".format)])
def test_connected_components_handles_path_and_star_graphs_across_tasks(
    spark, configure, kind, name
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 25})
    ids = [name(number) for number in random.Random(2).sample(range(-500, 500), 405)]
    path = ids[:200]
    star = ids[200:402]
    pair = ids[402:404]
    isolated = ids[404]
    edges = [
        *zip(path, path[1:]),
        *((max(star), leaf) for leaf in star),
        pair,
        pair[::-1],
        (isolated, isolated),
    ]
    roots = connected_components(
        make_df(spark, {"one": kind, "other": kind}, map(tuple, edges)), chunk_size=50
    )
    assert_rows(
        roots,
        [
            (node, min(nodes))
            for nodes in (path, star, pair)
            for node in nodes
            if node != min(nodes)
        ],
    )


def metres(point, other_point):
    (lat, lon), (other_lat, other_lon) = map(np.radians, (point, other_point))
    lon_term = (
        math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    )
    return round(
        2
        * 6_371_000
        * math.asin(min(1, math.sqrt(math.sin((other_lat - lat) / 2) ** 2 + lon_term)))
    )


def make_scattered_points():
    rng = random.Random(3)
    return [
        *((rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)),
        *((rng.gauss(52, 0.00002), rng.gauss(-1, 0.00002)) for _ in range(40)),
        *(
            (rng.gauss(0, 0.1), rng.choice([-1, 1]) * rng.uniform(179.9, 180))
            for _ in range(20)
        ),
        *((rng.choice([90, 89.99]), rng.uniform(-180, 180)) for _ in range(15)),
        *[(52.001, -1.0)] * 60,
    ]


@pytest.mark.parametrize(
    "places", [make_scattered_points(), [(0, 0), (0, 180), (-90, 0)], [(5, 5)]], ids=len
)
def test_nearest_neighbours_are_exact(spark, places):
    points = {f"p{i}": point for i, point in enumerate(places)}
    expected = [
        (
            name,
            sorted(
                points.keys() - {name},
                key=lambda other: (metres(point, points[other]), other),
            )[:5],
        )
        for name, point in points.items()
    ]
    df = make_df(
        spark,
        {"name": "string", "lat": "double", "lon": "double"},
        ((k, *v) for k, v in points.items()),
    )
    assert_rows(find_nearest_neighbours(df, "name", 5), expected)


@pytest.mark.parametrize(("reach", "recall"), [(0.5, 0.93), (1.0, 1.0)])
def test_earlier_neighbours_meet_recall_target_with_duplicate_vectors(
    spark, reach, recall
):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 8)) * np.arange(1, 9)
    vectors[1000:] = vectors[1000]
    days = np.concatenate([[0, 0, 1, 2], rng.integers(3, 12, len(vectors) - 4)])
    df = make_df(
        spark,
        VECTOR_COLUMNS,
        zip(map(str, range(len(days))), days.tolist(), vectors.tolist()),
    )
    neighbours = (
        find_earlier_neighbours(df, 5, reach, tile_size=60)
        .toPandas()
        .sort_values("rank")
    )
    assert set(neighbours.label.astype(int)) == set(np.flatnonzero(days > 0))
    true_positives = 0
    for label, matches in neighbours.groupby("label"):
        distances = np.linalg.norm(vectors - vectors[int(label)], axis=1)
        nearest = np.sort(distances[days < days[int(label)]])[:5]
        assert (
            matches["rank"].tolist() == list(range(1, len(nearest) + 1))
            and matches.match_label.is_unique
        )
        assert (
            matches.distance.is_monotonic_increasing
            and (matches.match_day < matches.day).all()
        )
        assert np.allclose(matches.distance, distances[matches.match_label.astype(int)])
        true_positives += (matches.distance <= nearest[-1] + 1e-9).sum()
    assert true_positives / len(neighbours) >= recall


@pytest.mark.parametrize(
    "rows", [[], [("a", 1, [0.0])], [(name, 1, [0.0, 3.0]) for name in "abcd"]], ids=len
)
def test_returns_no_neighbours_without_earlier_vectors(spark, rows):
    assert find_earlier_neighbours(make_df(spark, VECTOR_COLUMNS, rows), 5).isEmpty()
