"""Count a corpus's words and n-grams in Spark and store the counts as sorted hash arrays.

Every shuffle is keyed by a hash of the full word or n-gram and follows a map-side aggregation, so very frequent
words or contexts do not skew the reducers. Counts are shuffled in compressed blocks, since one row per n-gram would
be many times the size of the corpus.

Each n-gram's count columns (``tallies``) hold its own count and its statistics as a context: the total count of its
successors and the number of distinct successors with counts of 1, 2 and 3+. Lower orders use the continuation counts
that Kneser-Ney smoothing requires (the number of distinct preceding words), so each order's reducers compute the
counts for the next lower order.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    hash_columns,
    split_batches,
    to_list_array,
    lengths_to_offsets,
    run_offsets,
    segment_sums,
)
from skyledger.llm.hash_arrays import HashArrays, shard_of, write_shard
from skyledger.llm.words import Words

COUNT_STATS = ("total", "distinct", "once", "twice", "three_times", "four_times")
"""Summary statistics for one order: total count, distinct n-grams, and the number of n-grams with counts 1 to 4."""

_NUM_COUNT_COLUMNS = 5
_END_KEY = 0
_START_ID, _UNKNOWN_ID = 0, -1
_CHUNK_BYTES = 2**22
_BLOCKS_SCHEMA = "shard int, block binary, spectrum array<long>"


def ngram_table_path(model: str, order: int) -> str:
    """Return the path of a model's n-gram count table for the given order."""
    return f"{model}/{order}-grams"


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the ASCII-lowercased words, with an end key after each text, and the per-text offsets."""
    words = Words.of(pc.ascii_lower(texts))
    return np.insert(words.hashes(), words.bounds[1:], _END_KEY), lengths_to_offsets(
        words.counts + 1
    )


class Vocabulary:
    """A model's stored vocabulary. Frequent words have low ids so that n-gram blocks compress well."""

    def __init__(self, model: str, shards: int):
        self._table = HashArrays(f"{model}/words", shards, 2)

    def padded_ids(
        self, texts: pa.Array, order: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Convert texts to token ids, left-padding each text with ``order - 1`` start tokens.

        Returns the padded ids, the non-padding positions, each token's training count and the unpadded text offsets.
        """
        keys, offsets = token_keys(texts)
        encoded_keys = pa.array(keys).dictionary_encode()
        ids, counts = self._table.get(encoded_keys.dictionary.to_numpy()).astype(
            np.int64
        )
        ids[counts == 0] = _UNKNOWN_ID
        indices = encoded_keys.indices.to_numpy()
        padded = np.insert(
            ids.take(indices), np.repeat(offsets[:-1], order - 1), _START_ID
        )
        return (
            padded,
            np.flatnonzero(padded != _START_ID),
            counts.take(indices),
            offsets,
        )


def _encode_blocks(shards: np.ndarray, columns: np.ndarray) -> pa.RecordBatch:
    """Compress each run of equal shard ids into a block of byte planes, delta-encoding the first column."""
    runs = run_offsets(shards)
    deltas = np.diff(columns[0], prepend=0)
    deltas[runs[:-1]] = columns[0][runs[:-1]]
    columns = [column.astype("<u8") for column in (deltas, *columns[1:])]
    widths = [(int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns]
    used_bytes = [
        column.view(np.uint8).reshape(-1, 8).T[:width]
        for column, width in zip(columns, widths)
    ]
    planes = np.concatenate(
        used_bytes, out=np.empty((sum(widths), len(shards)), np.uint8)
    )
    codec = pa.Codec("zstd")
    blocks = [
        (end - start).to_bytes(4)
        + bytes(widths)
        + codec.compress(planes[:, start:end].tobytes(), asbytes=True)
        for start, end in pairwise(runs.tolist())
    ]
    return pa.record_batch(
        {
            "shard": shards[runs[:-1]].astype(np.int32),
            "block": pa.array(blocks, pa.binary()),
            "spectrum": pa.nulls(len(blocks), pa.list_(pa.int64())),
        }
    )


def _decode_blocks(batches: Iterable[pa.RecordBatch], num_columns: int) -> np.ndarray:
    """Decode and concatenate all blocks into ``num_columns`` columns."""
    blocks = [
        block for batch in batches for block in batch["block"].drop_null().to_pylist()
    ]
    offsets = lengths_to_offsets(
        np.array([int.from_bytes(block[:4]) for block in blocks], np.int64)
    ).tolist()
    columns = np.zeros((num_columns, offsets[-1], 8), np.uint8)
    codec = pa.Codec("zstd")
    for block, (start, end) in zip(blocks, pairwise(offsets)):
        widths = block[4 : 4 + num_columns]
        payload = codec.decompress(
            block[4 + num_columns :], sum(widths) * (end - start)
        )
        planes = iter(np.frombuffer(payload, np.uint8).reshape(-1, end - start))
        for column, width in zip(columns, widths):
            for byte in range(width):
                column[start:end, byte] = next(planes)
        deltas = columns[0, start:end].view("<i8").ravel()
        np.cumsum(deltas, out=deltas)
    return columns.view("<i8")[:, :, 0]


def _sum_by_key(
    keys: np.ndarray, order: np.ndarray, columns: np.ndarray, num_key_cols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by the indices in ``order`` and merge adjacent equal keys, summing the columns after ``num_key_cols``."""
    keys = keys.take(order)
    runs = run_offsets(keys)
    first_indices = order.take(runs[:-1])
    merged = np.empty((len(columns), len(runs) - 1), np.int64)
    for i, column in enumerate(columns):
        merged[i] = (
            column.take(first_indices)
            if i < num_key_cols
            else segment_sums(column.take(order), runs)
        )
    return keys.take(runs[:-1]), merged


def _partition_ngrams(
    ngrams: list[np.ndarray], tallies: list[np.ndarray], shards: int
) -> pa.RecordBatch:
    """Aggregate n-gram counts into per-shard blocks, each sorted by first word id to keep the deltas small."""
    keys = hash_columns(ngrams)
    shard_bits = shards.bit_length()
    word_bits = int(ngrams[0].max(initial=0)).bit_length()
    prefix = shard_of(keys, shards).astype(np.uint64) << word_bits | ngrams[0].view(
        np.uint64
    )
    sort_indices = np.argsort(
        prefix << 64 - shard_bits - word_bits | keys >> shard_bits + word_bits
    )
    keys, columns = _sum_by_key(keys, sort_indices, [*ngrams, *tallies], len(ngrams))
    return _encode_blocks(shard_of(keys, shards), columns)


def _count_stats_batch(shard: int, order: int, counts: np.ndarray) -> pa.RecordBatch:
    """Build a single-row batch holding the n-gram order followed by one shard's ``COUNT_STATS``."""
    num_zeros, *count_of_counts = np.bincount(np.minimum(counts, 5), minlength=6)[:5]
    stats = np.array(
        [order, counts.sum(), len(counts) - num_zeros, *count_of_counts], np.int64
    )
    return pa.record_batch(
        {
            "shard": np.int32([shard]),
            "block": pa.nulls(1, pa.binary()),
            "spectrum": to_list_array([0, len(stats)], stats),
        }
    )


def _collect_count_stats(df: DataFrame) -> dict[int, list[int]]:
    sums = (F.sum(F.col("spectrum")[i + 1]) for i in range(len(COUNT_STATS)))
    return {
        order: stats
        for order, *stats in df.groupBy(F.col("spectrum")[0]).agg(*sums).collect()
    }


def _emit_word_blocks(
    batches: Iterable[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _CHUNK_BYTES):
        keys, counts = np.unique(token_keys(batch["text"])[0], return_counts=True)
        order = np.argsort(shard_of(keys, shards), kind="stable")
        yield _encode_blocks(
            shard_of(keys[order], shards),
            np.array([keys.view(np.int64), counts])[:, order],
        )


def _store_words(
    batches: Iterable[pa.RecordBatch], model: str, shards: int
) -> Iterator[pa.RecordBatch]:
    shard, (keys, counts) = TaskContext.get().partitionId(), _decode_blocks(batches, 2)
    keys, (counts,) = _sum_by_key(
        keys.view(np.uint64), np.argsort(keys.view(np.uint64)), [counts], 0
    )
    ids = 1 + shard + shards * np.argsort(np.argsort(-counts, kind="stable"))
    write_shard(f"{model}/words", shard, keys, np.array([ids, counts]), whole_keys=True)
    yield _count_stats_batch(shard, 0, counts)


def count_words(texts: DataFrame, model: str, shards: int) -> tuple[int, int]:
    """Write the vocabulary under the ``model`` path and return the total and distinct token counts."""
    blocks = texts.mapInArrow(
        partial(_emit_word_blocks, shards=shards), _BLOCKS_SCHEMA
    ).repartitionById(shards, "shard")
    shard_stats = blocks.mapInArrow(
        partial(_store_words, model=model, shards=shards), _BLOCKS_SCHEMA
    )
    total, distinct, *_ = _collect_count_stats(shard_stats).get(0, [0, 0])
    return total, distinct


def _emit_ngram_blocks(
    batches: Iterable[pa.RecordBatch], model: str, shards: int, order: int
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(model, shards)
    for batch in split_batches(batches, _CHUNK_BYTES):
        ids, token_positions, *_ = vocabulary.padded_ids(batch["text"], order)
        ngrams = [ids.take(token_positions - lag) for lag in reversed(range(order))]
        yield _partition_ngrams(
            ngrams, [np.ones(len(token_positions), np.int8)], shards
        )


def _store_ngrams(
    batches: Iterable[pa.RecordBatch], model: str, shards: int, order: int, tallies: int
) -> Iterator[pa.RecordBatch]:
    """Write this task's shard, forward the count stats, and emit each n-gram's suffix and context for ``order - 1``."""
    batches, shard = list(batches), TaskContext.get().partitionId()
    columns = _decode_blocks(batches, order + tallies)
    keys = hash_columns(columns[:order])
    keys, columns = _sum_by_key(keys, np.argsort(keys), columns, order)
    write_shard(ngram_table_path(model, order), shard, keys, columns[order:])
    yield from (batch.filter(batch["spectrum"].is_valid()) for batch in batches)
    yield _count_stats_batch(shard, order, columns[order])
    if order > 1:
        # N-grams made entirely of start tokens occur only as contexts and have no count to propagate.
        columns = columns[: order + 1].compress(columns[order] > 0, axis=1)
        *ngrams, counts = columns
        zeros = np.zeros(len(counts), np.int8)
        yield _partition_ngrams(
            ngrams[1:], [zeros + 1] + [zeros] * (_NUM_COUNT_COLUMNS - 1), shards
        )
        yield _partition_ngrams(
            ngrams[:-1], [zeros, counts, counts == 1, counts == 2, counts > 2], shards
        )


def count_ngrams(
    texts: DataFrame, model: str, shards: int, order: int
) -> list[list[int]]:
    """Write counts for all n-grams up to ``order`` alongside the vocabulary and return each order's ``COUNT_STATS``."""
    blocks = texts.mapInArrow(
        partial(_emit_ngram_blocks, model=model, shards=shards, order=order),
        _BLOCKS_SCHEMA,
    )
    for current_order in range(order, 0, -1):
        num_count_cols = 1 if current_order == order else _NUM_COUNT_COLUMNS
        store_shard = partial(
            _store_ngrams,
            model=model,
            shards=shards,
            order=current_order,
            tallies=num_count_cols,
        )
        blocks = blocks.repartitionById(shards, "shard").mapInArrow(
            store_shard, _BLOCKS_SCHEMA
        )
    stats_by_order = _collect_count_stats(blocks)
    return [
        stats_by_order.get(current_order, [0] * len(COUNT_STATS))
        for current_order in range(1, order + 1)
    ]
