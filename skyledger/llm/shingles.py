"""TF-IDF vectors over word shingles, with the exact document frequency of every shingle in the corpus.

Texts are processed in blocks. Document counts are pre-aggregated per block and shuffled to shards by shingle hash.
Each shard returns the totals for shingles that occur in more than one text. A shingle that occurs in every text
therefore costs its shard only one entry per block, and no frequency table is broadcast.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    flatten_to_numpy,
    split_batches,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from skyledger.llm.steps import CheckpointStore
from skyledger.llm.words import Words, ngram_hashes

_BLOCKS_PER_SHARD = 4
_VECTORS_SCHEMA = (
    "node long, total double, shared double, shingles array<long>, weights array<float>"
)


def term_frequencies(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, their counts, and the per-text offsets into both arrays.

    ASCII letters are lowercased. A text with fewer than ``size`` words, including an empty one, is a single shingle.
    """
    words = Words.of(pc.ascii_lower(texts))
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], size), 0)
    counts = np.maximum(words.counts - size + 1, 1)
    starts = concat_ranges(words.bounds[:-1] + size * np.arange(len(texts)), counts)
    shingles = ngram_hashes(padded, size)[starts].view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[offsets] = True
    runs = np.flatnonzero(is_run_start)
    return shingles[runs[:-1]], np.diff(runs), np.searchsorted(runs, offsets)


def _emit_frequency_requests(
    batches: Iterable[pa.RecordBatch], size: int, shards: int, limit: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(run_offsets(batch["block"].to_numpy()).tolist()):
            for chunk in split_batches([batch[start:end]], limit):
                shingles, doc_counts = np.unique(
                    term_frequencies(chunk["text"], size)[0], return_counts=True
                )
                shard_ids = (shingles.view(np.uint64) >> 32) * shards >> 32
                runs = run_offsets(shard_ids)
                yield pa.record_batch(
                    {
                        "shard": shard_ids[runs[:-1]].astype(np.int32),
                        "block": pa.repeat(chunk["block"][0], len(runs) - 1),
                        "shingles": to_list_array(runs, shingles),
                        "texts": to_list_array(runs, doc_counts.astype(np.int16)),
                    }
                )


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        requests = pa.concat_batches(batches)
        shingles = requests["shingles"].flatten().to_numpy()
        order = np.argsort(shingles)
        runs = run_offsets(shingles.take(order))
        totals = np.empty(len(shingles), np.int64)
        totals[order] = np.repeat(
            segment_sums(requests["texts"].flatten().to_numpy().take(order), runs),
            np.diff(runs),
        )
        shared_idx = np.flatnonzero(totals > 1)
        offsets = np.searchsorted(
            shared_idx,
            lengths_to_offsets(requests["shingles"].value_lengths().to_numpy()),
        )
        doc_freqs = {
            "shingles": to_list_array(offsets, shingles[shared_idx]),
            "texts": to_list_array(offsets, totals[shared_idx]),
        }
        yield pa.record_batch({"block": requests["block"]} | doc_freqs).filter(
            np.diff(offsets) > 0
        )


def inverse_document_frequency(
    frequency: np.ndarray, corpus_size: int, smoothing: float
) -> np.ndarray:
    """Compute smoothed IDF, as if ``1 + smoothing * corpus_size`` extra documents contained every shingle."""
    pseudocount = 1 + smoothing * corpus_size
    return 1 + np.log((corpus_size + pseudocount) / (frequency + pseudocount))


def tfidf_vectors(
    texts: DataFrame,
    checkpoints: CheckpointStore,
    size: int,
    smoothing: float,
    min_shared: float,
    shard_bytes: int,
) -> DataFrame:
    """Compute TF-IDF for a materialised table of distinct texts with ``node`` (ascending ids), ``text`` and ``bytes``.

    Returns ``node``, the sorted ``shingles`` and their ``weights``, the ``total`` weight, and the ``shared`` weight
    of shingles that also occur in another text. Texts whose shared fraction of the total weight is below
    ``min_shared`` are dropped, since they cannot reach that similarity with any other text.
    """
    n_texts, corpus_bytes = texts.agg(
        F.count("*"), F.coalesce(F.sum(F.col("bytes") + 1), F.lit(1))
    ).first()
    shards = max(
        corpus_bytes // shard_bytes, texts.sparkSession.sparkContext.defaultParallelism
    )
    block_bytes = -(-shard_bytes // _BLOCKS_PER_SHARD)
    texts_per_block = int(
        np.clip(block_bytes * n_texts // corpus_bytes, 1, np.iinfo(np.int16).max)
    )
    blocks = texts.select(
        F.expr(f"node DIV {texts_per_block}").alias("block"), "node", "text"
    )
    emit_requests = partial(
        _emit_frequency_requests, size=size, shards=shards, limit=2 * block_bytes
    )
    requests = blocks.mapInArrow(
        emit_requests, "shard int, block long, shingles array<long>, texts array<short>"
    )
    doc_freqs = checkpoints.table(
        requests.repartitionById(shards, "shard").mapInArrow(
            _count_document_frequencies,
            "block long, shingles array<long>, texts array<long>",
        )
    )

    def compute_vectors(block: pa.Table, block_freqs: pa.Table) -> pa.Table:
        shingles, tf, offsets = term_frequencies(block["text"].combine_chunks(), size)
        freq_idx = (
            pc.index_in(shingles, pa.array(flatten_to_numpy(block_freqs["shingles"])))
            .fill_null(-1)
            .to_numpy()
        )
        idf = inverse_document_frequency(
            np.append(flatten_to_numpy(block_freqs["texts"]), 1), n_texts, smoothing
        )
        weights = (tf * idf[freq_idx]).astype(np.float32)
        total, shared = (
            np.add.reduceat(values, offsets[:-1], dtype=float)
            for values in (weights, weights * (freq_idx >= 0))
        )
        vectors = {
            "shingles": to_list_array(offsets, shingles),
            "weights": to_list_array(offsets, weights),
        }
        sums = {"node": block["node"], "total": total, "shared": shared}
        return pa.table(sums | vectors).filter(shared >= min_shared * total)

    return (
        blocks.groupBy("block")
        .cogroup(doc_freqs.groupBy("block"))
        .applyInArrow(compute_vectors, _VECTORS_SCHEMA)
    )
