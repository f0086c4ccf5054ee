"""Approximate nearest neighbours among dated vectors, looking only at earlier days.

Vectors are filed into cells around k-means centres that are fitted on all of them. Each is first compared with the
contents of its own cell, which bounds how far away its matches can be. It then visits the other cells whose borders
are near enough, given that bound, to hide better ones.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.operators.ranking import top_rows
from skyledger.sources.scratch import Scratch

_MAX_MATRIX_SIZE = 2_000_000
_MATCHES = pa.schema(
    {
        "label": pa.string(),
        "day": pa.int32(),
        "match_label": pa.string(),
        "match_day": pa.int32(),
        "distance": pa.float64(),
    }
)
_MATCH_ROWS = from_arrow_schema(_MATCHES)


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pa.chunked_array(vectors)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(vectors), -1)
    )


def _remoteness(
    queries: np.ndarray, others: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Scores that order ``others`` by distance from each query, for a bounded slice of queries at a time."""
    step = max(1, _MAX_MATRIX_SIZE // len(others))
    norms = (others**2).sum(axis=1) / 2
    for start in range(0, len(queries), step):
        yield slice(start, start + step), norms - queries[
            start : start + step
        ] @ others.T


def _closest(
    queries: pa.Table, candidates: pa.Table, count: int
) -> Iterator[pa.RecordBatch]:
    """Rows of ``_MATCHES``: each query's nearest few among the candidates of earlier days."""
    if not len(queries) or not len(candidates):
        return
    vectors = _matrix(queries["vector"])
    others = _matrix(candidates["vector"])
    days = queries["day"].to_numpy()
    other_days = candidates["day"].to_numpy()
    for part, scores in _remoteness(vectors, others):
        scores[other_days >= days[part, None]] = np.inf
        best = np.argpartition(scores, min(count, len(others)) - 1, axis=1)[:, :count]
        row, place = np.nonzero(other_days[best] < days[part, None])
        query, match = row + part.start, best[row, place]
        columns = queries.select(["label", "day"]).take(query).columns
        columns += candidates.select(["label", "day"]).take(match).columns
        columns.append(np.linalg.norm(vectors[query] - others[match], axis=1))
        yield from pa.table(columns, schema=_MATCHES).to_batches()


def _fit_centres(vectors: DataFrame, total: int) -> np.ndarray:
    kmeans = KMeans(
        k=max(2, round(math.sqrt(total) / 2)), maxIter=5, initMode="random", seed=0
    )
    return np.array(
        kmeans.fit(
            vectors.select(array_to_vector("vector").alias("features"))
        ).clusterCenters()
    )


def _nearest_cell(centres: np.ndarray) -> Column:
    @F.arrow_udf("int")
    def nearest_cell(vectors: pa.Array) -> pa.Array:
        cells = [
            scores.argmin(axis=1)
            for _, scores in _remoteness(_matrix(vectors), centres)
        ]
        return pa.array(np.concatenate(cells), pa.int32())

    return nearest_cell("vector")


def _further_cells(centres: np.ndarray, first_days: np.ndarray, reach: float) -> Column:
    """The other cells that hold an earlier day, and whose border is within ``reach`` times a row's ``bound``."""

    @F.arrow_udf("array<int>")
    def further_cells(
        vectors: pa.Array, days: pa.Array, cells: pa.Array, bounds: pa.Array
    ) -> pa.Array:
        chosen = []
        limits = reach * bounds.fill_null(np.inf).to_numpy()
        for part, scores in _remoteness(_matrix(vectors), centres):
            own = cells.to_numpy()[part]
            rows = np.arange(len(scores))
            _, from_own = next(_remoteness(centres[own], centres))
            gaps = np.sqrt(
                np.maximum(
                    2 * (from_own - from_own[rows, own, None]), np.finfo(float).eps
                )
            )
            borders = (scores - scores[rows, own, None]) / gaps
            visit = (borders <= limits[part, None]) & (
                first_days < days.to_numpy()[part, None]
            )
            visit[rows, own] = False
            chosen += map(np.flatnonzero, visit)
        return pa.array(chosen, pa.list_(pa.int64())).cast(pa.list_(pa.int32()))

    return further_cells("vector", "day", "cell", "bound")


def _best(matches: DataFrame, count: int) -> DataFrame:
    return top_rows(
        matches, ["label", "day"], ["distance", "match_day", "match_label"], count
    )


def _tiled(rows: DataFrame, grid: DataFrame, own: str, other: str) -> GroupedData:
    """Deal each cell's rows over its ``own`` axis of the grid, and copy them along the ``other``."""
    return (
        rows.join(grid, "cell")
        .withColumn(own, F.pmod(F.xxhash64("label", "day"), own))
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        .groupBy("cell", "query_part", "candidate_part")
    )


def _search(
    queries: DataFrame, candidates: DataFrame, count: int, tile_size: int
) -> DataFrame:
    """Match the two sides cell by cell. A crowded cell is cut into a grid of tiles of bounded size."""

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count("*") / tile_size).alias(name))

    def match_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_closest(left, right, count), _MATCHES)

    # One row per cell: half the square root of the number of vectors.
    grid = F.broadcast(
        parts(queries, "query_part").join(parts(candidates, "candidate_part"), "cell")
    )
    return (
        _tiled(queries, grid, "query_part", "candidate_part")
        .cogroup(_tiled(candidates, grid, "candidate_part", "query_part"))
        .applyInArrow(match_tile, _MATCH_ROWS)
    )


def nearest_earlier(
    vectors: DataFrame, count: int, reach: float = 0.5, tile_size: int = 20_000
) -> DataFrame:
    """For rows of ``label``, ``day`` (a number) and ``vector``, the closest rows of earlier days.

    Returns ``label``, ``day``, ``rank``, ``match_label``, ``match_day`` and the true Euclidean ``distance``.
    Every row gets ``count`` matches, or all that exist. A cell is visited if its border is nearer than ``reach``
    times the farthest match in the row's own cell. With 1 the result is exact. Half of that misses little, since a
    match seldom lies straight across a border.
    """
    with Scratch(vectors.sparkSession) as scratch:
        vectors = scratch.table(vectors.select("label", "day", "vector"))
        if not (total := vectors.count()):
            return _best(vectors.sparkSession.createDataFrame([], _MATCH_ROWS), count)
        centres = _fit_centres(vectors, total)
        filed = scratch.table(vectors.withColumn("cell", _nearest_cell(centres)))
        # Of identical vectors the earliest few serve every query, however many there are.
        candidates = scratch.table(
            top_rows(filed, ["vector"], ["day", "label"], count).drop("rank")
        )
        nearby = scratch.table(
            _best(_search(filed, candidates, count, tile_size), count)
        )

        first_days = np.full(len(centres), np.inf)
        for cell, day in candidates.groupBy("cell").agg(F.min("day")).collect():
            first_days[cell] = day
        bounds = nearby.where(F.col("rank") == count).select(
            "label", "day", F.col("distance").alias("bound")
        )
        bounded = filed.join(bounds, ["label", "day"], "left")
        routed = scratch.table(
            bounded.withColumn("cell", _further_cells(centres, first_days, reach))
        )
        further = _search(
            routed.withColumn("cell", F.explode("cell")), candidates, count, tile_size
        )
        return scratch.keep(
            scratch.table(_best(nearby.drop("rank").unionByName(further), count))
        )
