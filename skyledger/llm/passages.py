"""Shard a corpus so that identical word windows are co-located, then find and remove duplicate spans.

Each window's minimiser is its n-gram with the lowest hash (Roberts et al., "Reducing storage requirements for
biological sequence comparison", 2004). Identical windows have identical minimisers. Consecutive windows that share
a minimiser position form a passage, and passages are partitioned by minimiser. Each shard can therefore be
searched independently, and passages with a unique minimiser can be skipped.

Passages with a hot minimiser key are salted across several shards. Each of those shards forwards one occurrence of
every distinct window to a second pass, keyed by the hash of the whole window. No duplicates are missed, and no shard
has to hold more than a few hundred passages per key, or the square root of that key's passage count.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    split_batches,
    to_list_array,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    run_offsets,
    from_utf8_buffers,
    text_chunk_slices,
)
from skyledger.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    doc_key_columns,
    unwrap_rows,
    text_or_empty,
    wrap_rows,
)
from skyledger.llm.steps import CheckpointStore
from skyledger.llm.words import Words, ngram_hashes

_CHUNK_BYTES = 2**20
_EXTRACT_BATCH_WORDS = 2**17

_POSITIONS_SCHEMA = "key long, doc long, version long, start int, length int, pivot int"
_PASSAGES_SCHEMA = f"{_POSITIONS_SCHEMA}, salted boolean, text string"
_EDIT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: int, length: int>>"


@dataclass(frozen=True)
class Shard:
    """Dictionary-encoded passages in corpus order.

    Dictionary entry ``s`` is ``symbols[bounds[s]:bounds[s + 1]]``, with words encoded as ids starting at 1. Each
    passage has a dictionary index (``spelling``), a minimiser offset (``pivot``), and a ``precedence``: its dense
    rank in corpus order, which ties only for the same position in duplicate rows.
    """

    symbols: np.ndarray
    bounds: np.ndarray
    spelling: np.ndarray
    pivot: np.ndarray
    precedence: np.ndarray


SearchFn = Callable[[Shard, int], np.ndarray]
"""Takes a shard and a window length, and returns a (passage, position) mask of the windows to remove."""


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _locate_passages(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the position of every passage, keyed by its minimiser hash."""
    ngram_size = max(window // 3, 1)
    for batch in split_batches(batches, _CHUNK_BYTES):
        words = Words.of(batch["text"])
        hashes = ngram_hashes(words.hashes(), ngram_size)
        # Pack the position into the low bits so the minimum carries its index and ties go to the leftmost n-gram.
        minima = _sliding_minimum(
            hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64),
            window - ngram_size + 1,
        )
        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
        )
        minimiser_positions = minima[window_starts].astype(np.uint32)
        runs = run_offsets(minimiser_positions)
        starts = window_starts[runs[:-1]]
        anchors = minimiser_positions[runs[:-1]]
        doc_idx = np.searchsorted(words.bounds, starts, "right") - 1
        yield pa.record_batch(
            {
                "key": hashes[anchors].view(np.int64),
                **{name: batch[name].take(doc_idx) for name in DOC_KEY},
                "start": (starts - words.bounds[doc_idx]).astype(np.int32),
                "length": (np.diff(runs) + window - 1).astype(np.int32),
                "pivot": (anchors - starts).astype(np.int32),
            }
        )


def _cap_duplicates_at_two(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep at most two rows per id and text. Two suffice to detect duplication, and salting cannot spread the rest."""
    seen = Counter()
    for batch in batches:
        keep_mask = []
        for doc_key in zip(*(batch[name].to_pylist() for name in DOC_KEY)):
            seen[doc_key] += 1
            keep_mask.append(seen[doc_key] <= 2)
        if any(keep_mask):
            yield batch if all(keep_mask) else batch.filter(keep_mask)


def _extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the passages at the positions in each document's ``places`` column."""
    for batch in split_batches(_cap_duplicates_at_two(batches), _CHUNK_BYTES):
        words = Words.of(batch["text"])
        all_positions = batch["places"].flatten()
        all_doc_idx = np.repeat(np.arange(len(batch)), batch["places"].value_lengths())
        for chunk in chunk_slices(
            all_positions.field("length").to_numpy(), _EXTRACT_BATCH_WORDS
        ):
            positions, doc_idx = all_positions[chunk], all_doc_idx[chunk]
            starts = words.bounds[doc_idx] + positions.field("start").to_numpy()
            yield pa.record_batch(
                {
                    "key": positions.field("key"),
                    **{name: batch[name].take(doc_idx) for name in DOC_KEY},
                    **{
                        name: positions.field(name)
                        for name in ("start", "length", "pivot", "salted")
                    },
                    "text": words.quote(starts, positions.field("length").to_numpy()),
                }
            )


def _shards(
    batches: Iterable[pa.RecordBatch], shard_words: int
) -> Iterator[pa.RecordBatch]:
    """Regroup key-sorted passages into shards of about ``shard_words`` words without splitting a key."""
    buffer, buffered_words = [], 0
    for batch in split_batches(batches, shard_words):
        if buffered_words >= shard_words:
            split_idx = int(
                np.searchsorted(
                    batch["key"].to_numpy(), buffer[-1]["key"][-1].as_py(), "right"
                )
            )
            if split_idx < len(batch):
                yield pa.concat_batches([*buffer, batch[:split_idx]])
                buffer = []
                buffered_words = 0
                batch = batch[split_idx:]
        buffer.append(batch)
        buffered_words += batch["length"].sum().as_py()
    if buffer:
        yield pa.concat_batches(buffer)


def _slice_passages(
    passages: pa.RecordBatch,
    row_idx: np.ndarray,
    offsets: np.ndarray,
    length: np.ndarray,
    key: np.ndarray,
    text: pa.Array,
) -> pa.RecordBatch:
    """Build passage records for slices that start ``offsets`` words into the selected passages."""
    return pa.record_batch(
        {
            "key": key.view(np.int64),
            **{name: passages[name].take(row_idx) for name in DOC_KEY},
            "start": (passages["start"].to_numpy()[row_idx] + offsets).astype(np.int32),
            "length": length.astype(np.int32),
            "pivot": np.zeros(len(row_idx), np.int32),
            "salted": np.zeros(len(row_idx), bool),
            "text": text,
        }
    )


def _build_repeated_spans(
    passages: pa.RecordBatch, is_repeated: np.ndarray, window: int
) -> pa.RecordBatch:
    """Return one span record, with null text, for each run of repeated windows."""
    row_idx, edges = np.nonzero(
        np.diff(is_repeated, axis=1, prepend=False, append=False)
    )
    row_idx = row_idx[::2]
    starts = edges[::2]
    ends = edges[1::2]
    zero_keys = np.zeros(len(row_idx), np.int64)
    null_texts = pa.nulls(len(row_idx), pa.string())
    return _slice_passages(
        passages, row_idx, starts, ends - starts + window - 1, zero_keys, null_texts
    )


def _deduplicate_windows(
    passages: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the first occurrence of each distinct window, keyed by its hash. Passages must be in corpus order."""
    words = Words.of(passages["text"])
    window_starts = concat_ranges(words.bounds[:-1], words.counts - window + 1)
    keys, first_idx = np.unique(
        ngram_hashes(words.hashes(), window)[window_starts], return_index=True
    )
    lengths = np.full(len(keys), window)
    for chunk in chunk_slices(lengths, _EXTRACT_BATCH_WORDS):
        starts = window_starts[first_idx[chunk]]
        row_idx = np.searchsorted(words.bounds, starts, "right") - 1
        offsets = starts - words.bounds[row_idx]
        yield _slice_passages(
            passages,
            row_idx,
            offsets,
            lengths[chunk],
            keys[chunk],
            words.quote(starts, window),
        )


def _search_shards(
    batches: Iterable[pa.RecordBatch], search: SearchFn, window: int, shard_words: int
) -> Iterator[pa.RecordBatch]:
    sort_columns = [*DOC_KEY, "start"]
    for passages in _shards(batches, shard_words):
        passages = passages.sort_by([(name, "ascending") for name in sort_columns])
        is_new_position = np.any(
            [np.diff(passages[name].to_numpy()) != 0 for name in sort_columns], axis=0
        )
        encoded = passages["text"].dictionary_encode()
        words = Words.of(encoded.dictionary)
        pivots = passages["pivot"].to_numpy()
        shard = Shard(
            words.symbols(),
            words.bounds,
            encoded.indices.to_numpy(),
            pivots,
            lengths_to_offsets(is_new_position),
        )
        yield _build_repeated_spans(passages, search(shard, window), window)
        yield from _deduplicate_windows(passages.filter(passages["salted"]), window)


def find_spans(
    docs: DataFrame, search: SearchFn, window: int, shard_words: int, group_size: int
) -> DataFrame:
    """Run ``search`` on every shard and return the matching word ``spans``, grouped by document key.

    Minimisers with more than ``group_size`` passages are salted. Neither salting nor ``shard_words`` affects which
    words the spans cover.
    """
    if min(window, shard_words, group_size) < 1:
        raise ValueError(
            "The window, the shards and the groups must have a size of at least 1."
        )

    def search_passages(passages: DataFrame) -> DataFrame:
        search_partition = partial(
            _search_shards, search=search, window=window, shard_words=shard_words
        )
        return (
            passages.repartition("key")
            .sortWithinPartitions("key")
            .mapInArrow(search_partition, _PASSAGES_SCHEMA)
        )

    texts = select_keyed_texts(docs)
    with CheckpointStore(docs.sparkSession) as checkpoints:
        positions = checkpoints.table(
            texts.mapInArrow(
                partial(_locate_passages, window=window), _POSITIONS_SCHEMA
            )
        )
        n_salts = F.ceil(F.least(F.col("count") / group_size, F.sqrt("count"))).alias(
            "salts"
        )
        duplicate_keys = checkpoints.table(
            positions.groupBy("key")
            .count()
            .filter(F.col("count") > 1)
            .select("key", n_salts)
        )
        salted_key = F.xxhash64(
            "key", F.pmod(F.xxhash64(*DOC_KEY, "start"), "salts")
        ).alias("key")
        position = F.struct(
            salted_key, "start", "length", "pivot", (F.col("salts") > 1).alias("salted")
        )
        candidates = checkpoints.table(
            positions.join(duplicate_keys, "key")
            .groupBy(*DOC_KEY)
            .agg(F.collect_set(position).alias("places"))
        )
        checkpoints.release(positions, duplicate_keys)
        first_pass = checkpoints.table(
            search_passages(
                texts.join(candidates, DOC_KEY).mapInArrow(
                    _extract_passages, _PASSAGES_SCHEMA
                )
            )
        )
        is_span = F.col("text").isNull()
        spans = first_pass.filter(is_span).unionByName(
            search_passages(first_pass.filter(~is_span))
        )
        # Materialise the aggregate so AQE can split partitions skewed by duplicate rows in the downstream join.
        return checkpoints.result(
            spans.groupBy(*DOC_KEY).agg(
                F.collect_set(F.struct("start", "length")).alias("spans")
            )
        )


def _build_text_edits(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Build an edit struct per text. ``text`` is null when unchanged, to avoid sending the same bytes back."""
    words = Words.of(texts)
    flat_spans = spans.flatten()
    doc_idx = np.repeat(np.arange(len(texts)), spans.value_lengths().fill_null(0))
    starts = words.bounds[doc_idx] + flat_spans.field("start").to_numpy()
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(
        (starts + flat_spans.field("length").to_numpy())[order]
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    doc_idx = doc_idx[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]

    # Remove each span's trailing whitespace. If the span ends the text, remove its leading whitespace too.
    is_last = ends == words.bounds[doc_idx + 1]
    prev_word_ends = np.where(
        starts == words.bounds[doc_idx], words.offsets[doc_idx], words.ends[starts - 1]
    )
    byte_starts = np.where(is_last, prev_word_ends, words.starts[starts])
    byte_ends = np.where(
        is_last, words.offsets[doc_idx + 1], words.starts.take(ends, mode="clip")
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    kept_bytes = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]

    span_offsets = np.searchsorted(doc_idx, np.arange(len(texts) + 1))
    edited_texts = from_utf8_buffers(
        kept_bytes,
        words.offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
    )
    merged_spans = [
        (starts - words.bounds[doc_idx]).astype(np.int32),
        (ends - starts).astype(np.int32),
    ]
    edit = {
        "text": edited_texts.take(
            pa.array(np.arange(len(texts)), mask=np.diff(span_offsets) == 0)
        ),
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        "spans": to_list_array(
            span_offsets, pa.StructArray.from_arrays(merged_spans, ["start", "length"])
        ),
    }
    return pa.record_batch(edit).to_struct_array()


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans returned by ``find_spans`` from ``text``, leaving the rest of the text unchanged.

    Adds ``n_words``, ``n_removed`` and ``spans``: the merged spans that were removed, as ``start`` and ``length``
    in words of the original text.
    """

    def compute_edits(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, text_spans in batches:
            for chunk in text_chunk_slices(texts, _CHUNK_BYTES):
                yield _build_text_edits(texts[chunk], text_spans[chunk])

    # Marked nondeterministic only to stop Catalyst from evaluating the UDF twice for a downstream filter.
    edit = F.arrow_udf(compute_edits, _EDIT_SCHEMA).asNondeterministic()(
        text_or_empty("row.text"), "spans"
    )
    edited = (
        wrap_rows(docs, *doc_key_columns())
        .join(spans, DOC_KEY, "left")
        .withColumn("edit", edit)
    )
    edit_columns = {
        name: F.col("edit")[name] for name in ("n_words", "n_removed", "spans")
    }
    return unwrap_rows(edited, text=F.coalesce("edit.text", "row.text"), **edit_columns)
