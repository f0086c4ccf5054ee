"""Connected components of a graph of any size and diameter.

Each pass shortens paths across partitions with the small-star and large-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014), then contracts the edges within each partition
locally. The graph is stored as edges from a ``node`` to a lower ``root``, and the edge count never grows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.sources.scratch import Scratch


def _find_component_roots(
    nodes: np.ndarray, roots: np.ndarray, size: int
) -> np.ndarray:
    """Label each of the ``size`` vertices with the lowest vertex index in its component."""
    labels = np.arange(size)
    while (labels[nodes] != labels[roots]).any():
        endpoints = labels[nodes], labels[roots]
        np.minimum.at(labels, np.maximum(*endpoints), np.minimum(*endpoints))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    vertices = pa.concat_arrays(edges.columns).unique().sort()
    nodes, roots = (
        pc.index_in(column, vertices).to_numpy() for column in edges.columns
    )
    labels = _find_component_roots(nodes, roots, len(vertices))
    star_edges = pa.record_batch([vertices, vertices.take(labels)], schema=edges.schema)
    return star_edges.filter(labels != np.arange(len(vertices)))


def _contract_edges_locally(edges: DataFrame, chunk_size: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield _to_star_edges(pa.concat_batches(chunk))
                chunk = []
        if chunk:
            yield _to_star_edges(pa.concat_batches(chunk))

    # Range partitioning co-locates nearby ids and splits a large star across partitions. It cannot split duplicates
    # of one edge, so deduplicate first: two stars produce a copy of the same edge for every node they share.
    edges = (
        edges.filter(F.col("node") != F.col("root"))
        .distinct()
        .repartitionByRange("root", "node")
    )
    return edges.mapInArrow(contract_partition, edges.schema)


def _run_contraction_pass(
    edges: DataFrame, scratch: Scratch, chunk_size: int
) -> DataFrame:
    """Contract the edges once into a new scratch table and release the input table."""
    # After local contraction a node has at most one edge per chunk, so this window is small.
    node_window = Window.partitionBy("node").orderBy("root")
    node = F.when(F.row_number().over(node_window) == 1, F.col("node")).otherwise(
        F.col("root")
    )
    relinked = edges.select(
        node.alias("node"), F.first("root").over(node_window).alias("root")
    )
    # Materialise the aggregate so that AQE can split the skewed join partition for a large component's root.
    parents = scratch.table(
        relinked.groupBy("node").agg(F.min("root")).toDF("root", "parent")
    )
    shortened = relinked.join(parents, "root", "left").select(
        "node", F.coalesce("parent", "root").alias("root")
    )
    next_edges = scratch.table(_contract_edges_locally(shortened, chunk_size))
    scratch.release(edges, parents)
    return next_edges


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "vertex")
    )
    role_counts = endpoints.groupBy("vertex").agg(
        (F.count_if(F.col("is_root") == 0) + F.max("is_root")).alias("roles")
    )
    return role_counts.filter(F.col("roles") > 1).isEmpty()


def connected_components(edges: DataFrame, chunk_size: int = 2_000_000) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the lowest id in its component.

    Roots have no row of their own. Each task holds at most roughly ``chunk_size`` edges at a time.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    with Scratch(edges.sparkSession) as scratch:
        directed_edges = scratch.table(
            _contract_edges_locally(directed_edges, chunk_size)
        )
        while not _is_star_forest(directed_edges):
            directed_edges = _run_contraction_pass(directed_edges, scratch, chunk_size)
        return scratch.keep(directed_edges)


def with_component_id(
    df: DataFrame, key: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the lowest ``key`` in each row's connected component, which may be its own key."""
    roots = connected_components(edges).toDF(key, output_col)
    return df.join(roots, key, "left").withColumn(
        output_col, F.coalesce(output_col, key)
    )
