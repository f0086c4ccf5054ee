"""Cluster near-duplicate documents using weighted MinHash and locality-sensitive hashing (LSH).

Exact duplicates are collapsed first. Texts whose signatures match in a band share a bucket, and get an edge if the
weighted Jaccard similarity of their TF-IDF shingles meets the threshold. Clusters are the connected components.

Buckets are never expanded into all pairs or capped in size. Each member is compared with its bucket's leader, which
resolves nearly all buckets. If a bucket still spans several clusters, members outside its largest cluster are compared
with the other members in tiles. The result is identical to an all-pairs comparison within each bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import lengths_to_offsets
from skyledger.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    doc_key_columns,
    unwrap_rows,
    text_or_empty,
    wrap_rows,
)
from skyledger.llm.shingles import tfidf_vectors
from skyledger.llm.steps import CheckpointStore
from skyledger.llm.weighted_minhash import band_keys, weighted_jaccard
from skyledger.operators.components import connected_components

# Weights are single-precision, so a similarity exactly at the threshold may round down by this much.
_ROUNDING_TOLERANCE = 1e-6
# A 64-bit hash would collide across billions of texts, so a second hash adds 32 more bits.
_TEXT_KEY = ["version", "fingerprint"]


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    With the defaults, two texts share a bucket with probability 99.8% at the threshold and nearly 100% at 0.9.
    ``smoothing`` is the fraction of the corpus a shingle must appear in before its weight drops significantly. It
    down-weights boilerplate without penalising the text shared by a large cluster of near duplicates. ``tile_size``
    and ``shard_bytes`` only limit per-task work: the texts per side of a tile, and the text size for shingle counting.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    bands: int = 16
    rows: int = 5
    smoothing: float = 0.05
    tile_size: int = 64
    shard_bytes: int = 2**23


def _iter_vectors(
    shingles: pa.ListArray, weights: pa.ListArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    offsets = lengths_to_offsets(shingles.value_lengths().to_numpy()).tolist()
    shingles, weights = shingles.flatten().to_numpy(), weights.flatten().to_numpy()
    return (
        (shingles[start:end], weights[start:end]) for start, end in pairwise(offsets)
    )


def _lsh_bucket_keys(bands: int, rows_per_band: int) -> Column:
    def compute_keys(shingles: pa.Array, weights: pa.Array) -> pa.Array:
        bucket_keys = [
            band_keys(*vector, bands, rows_per_band)
            for vector in _iter_vectors(shingles, weights)
        ]
        return pa.array(bucket_keys, pa.list_(pa.int64()))

    return F.arrow_udf(compute_keys, "array<long>")("shingles", "weights")


def _build_bucket_memberships(
    vectors: DataFrame, bucket_keys: Column, checkpoints: CheckpointStore
) -> DataFrame:
    """Return the members of each non-singleton bucket with its ``leader``, the node with the least unshared weight."""
    unshared_weight = F.col("total") - F.col("shared")
    signatures = checkpoints.table(
        vectors.select("node", unshared_weight.alias("own"), bucket_keys.alias("keys"))
    )
    members = signatures.select("node", "own", F.explode("keys").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min_by("node", "own").alias("leader"), F.count("*").alias("members")
    )
    return checkpoints.table(
        members.drop("own").join(
            checkpoints.table(buckets.filter(F.col("members") > 1)), "bucket"
        )
    )


def _find_leader_edges(
    memberships: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similarities = map(
                weighted_jaccard,
                _iter_vectors(*batch.columns[2:4]),
                _iter_vectors(*batch.columns[4:]),
            )
            yield batch.select(["leader", "node"]).filter(
                np.fromiter(similarities, float) >= threshold
            )

    pairs = (
        memberships.filter(F.col("node") != F.col("leader"))
        .select("node", "leader")
        .distinct()
    )
    nodes = vectors.select("node", "shingles", "weights")
    # Join on the leader last, when the rows are wide enough for AQE to detect a hot key and split its partition.
    pair_vectors = pairs.join(nodes, "node").join(
        nodes.toDF("leader", "leader_shingles", "leader_weights"), "leader"
    )
    return pair_vectors.mapInArrow(verify_pairs, "leader long, node long")


def _with_root(df: DataFrame, components: DataFrame, key: str) -> DataFrame:
    """Set ``root`` to the connected component of ``key``, defaulting to the key itself."""
    return (
        df.join(components.toDF(key, "found"), key, "left")
        .withColumn("root", F.coalesce("found", key))
        .drop("found")
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare a tile's probes with its other members and return the edges needed to merge all matching clusters."""
    root, total, shared, is_probe = (
        tile[name].to_numpy() for name in ("root", "total", "shared", "is_probe")
    )
    vectors = list(
        _iter_vectors(
            tile["shingles"].combine_chunks(), tile["weights"].combine_chunks()
        )
    )
    root, edges = root.copy(), []
    for probe in np.flatnonzero(is_probe):
        max_intersection = np.minimum(shared, shared[probe])
        can_match = max_intersection >= threshold * (
            total + total[probe] - max_intersection
        )
        for candidate in np.flatnonzero(~is_probe & can_match & (root != root[probe])):
            if (
                root[candidate] != root[probe]
                and weighted_jaccard(vectors[probe], vectors[candidate]) >= threshold
            ):
                edges.append((root[probe], root[candidate]))
                root[root == root[probe]] = root[candidate]
    return pa.table(
        dict(zip(("left", "right"), np.array(edges, np.int64).reshape(-1, 2).T))
    )


def _find_cross_cluster_edges(
    clustered: DataFrame,
    vectors: DataFrame,
    checkpoints: CheckpointStore,
    threshold: float,
    tile_size: int,
) -> DataFrame:
    """Find edges between clusters (``root`` ids) that share a bucket but were not merged by the leader comparison."""
    cluster_sizes = clustered.groupBy("bucket", "root").count()
    num_probes = (F.sum("count") - F.max("count")).alias("outside")
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.max_by("root", "count").alias("largest"), num_probes
    )
    unresolved = clustered.join(
        checkpoints.table(bucket_stats.filter(F.col("outside") > 0)), "bucket"
    )

    def assign_tiles(
        num_blocks: Column, num_other_blocks: Column, is_probe: bool
    ) -> Column:
        def build_tile(other_block: Column) -> Column:
            block = F.pmod(F.xxhash64("node"), num_blocks)
            row, column = (block, other_block) if is_probe else (other_block, block)
            return F.struct(
                "bucket",
                row.alias("row"),
                column.alias("column"),
                F.lit(is_probe).alias("is_probe"),
            )

        return F.transform(F.sequence(F.lit(0), num_other_blocks - 1), build_tile)

    rows = F.ceil(F.col("outside") / tile_size)
    cols = F.ceil(F.col("members") / tile_size)
    probe_tiles = F.when(
        F.col("root") != F.col("largest"), assign_tiles(rows, cols, True)
    ).otherwise(F.array())
    tiled = unresolved.join(vectors, "node").select(
        F.inline(F.concat(probe_tiles, assign_tiles(cols, rows, False))),
        "root",
        "total",
        "shared",
        "shingles",
        "weights",
    )
    by_tile = tiled.groupBy("bucket", "row", "column")
    return by_tile.applyInArrow(
        lambda tile: _compare_tile(tile, threshold), "left long, right long"
    )


def _cluster_texts(
    docs: DataFrame, checkpoints: CheckpointStore, search: NearDedupConfig
) -> DataFrame:
    """Return one row per distinct text with its key, lowest ``doc``, number of ``copies`` and cluster id (``root``)."""
    threshold = search.similarity - _ROUNDING_TOLERANCE
    by_text = select_keyed_texts(docs).groupBy(
        "version", F.hash("text").alias("fingerprint"), "text"
    )
    distinct_texts = by_text.agg(
        F.min("doc").alias("doc"), F.count("*").alias("copies")
    )
    # Node ids are only read back from the checkpoint table, so task retries cannot change them.
    extra_cols = {
        "node": F.monotonically_increasing_id(),
        "bytes": F.octet_length("text").cast("long"),
    }
    texts = checkpoints.table(distinct_texts.withColumns(extra_cols))
    tfidf = tfidf_vectors(
        texts,
        checkpoints,
        search.shingle_words,
        search.smoothing,
        threshold,
        search.shard_bytes,
    )
    vectors = checkpoints.table(tfidf)

    memberships = _build_bucket_memberships(
        vectors, _lsh_bucket_keys(search.bands, search.rows), checkpoints
    )
    components = connected_components(
        checkpoints.table(_find_leader_edges(memberships, vectors, threshold))
    )
    clustered = checkpoints.table(
        _with_root(memberships.filter(F.col("members") > 2), components, "node")
    )
    edges = checkpoints.table(
        _find_cross_cluster_edges(
            clustered, vectors, checkpoints, threshold, search.tile_size
        )
    )
    labelled = _with_root(texts.drop("text", "bytes"), components, "node")
    return checkpoints.table(
        labelled
        if edges.isEmpty()
        else _with_root(labelled, connected_components(edges), "root")
    )


def _summarise_clusters(texts: DataFrame) -> DataFrame:
    canonical_key = F.min(F.struct(*DOC_KEY, "fingerprint")).alias("first")
    return texts.groupBy("root").agg(canonical_key, F.sum("copies").alias("class_size"))


def _with_text_key(docs: DataFrame) -> DataFrame:
    return wrap_rows(
        docs, *doc_key_columns(), F.hash(text_or_empty()).alias("fingerprint")
    )


def find_near_duplicate_clusters(
    docs: DataFrame, search: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's lowest id), ``class_size`` and ``kept`` for each input row.

    Document frequencies are computed over distinct texts. Null, empty and blank texts form one cluster. Texts shorter
    than a shingle match only texts with the same words, and long texts are not truncated. Null ids sort last and
    appear as 2**63 - 1 in ``class_id``. Rows with the same id and text are all counted and get the same result.
    Different texts with the same id are ordered by hash. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    with CheckpointStore(docs.sparkSession) as checkpoints:
        texts = _cluster_texts(docs, checkpoints, search)
        clusters = checkpoints.table(_summarise_clusters(texts))
        assignments = checkpoints.result(
            texts.join(clusters, "root").select(*_TEXT_KEY, "first", "class_size")
        )
    is_canonical = F.struct(*DOC_KEY, "fingerprint") == F.col("first")
    labelled = _with_text_key(docs).join(assignments, _TEXT_KEY)
    return labelled.select(
        "row.doc_id",
        F.col("first.doc").alias("class_id"),
        "class_size",
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, search: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return exactly one unchanged row per cluster: the one ``find_near_duplicate_clusters`` marks as ``kept``."""
    with CheckpointStore(docs.sparkSession) as checkpoints:
        keys = checkpoints.result(
            _summarise_clusters(_cluster_texts(docs, checkpoints, search)).select(
                "first.*"
            )
        )
    return unwrap_rows(
        _with_text_key(docs)
        .join(keys, keys.columns, "left_semi")
        .dropDuplicates(keys.columns)
    )
