"""Pack tokenised documents into training sequences, splitting only documents longer than one sequence.

Only a histogram of piece lengths is collected to the driver. The resulting bin-packing plan assigns a position to the
n-th piece of each length. Pieces are then ranked within each length and joined to that plan.
"""

import json
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from skyledger.llm.arrays import (
    split_batches,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    from_utf8_buffers,
    to_utf8_buffers,
)
from skyledger.llm.bin_packing import BinGroup, plan_bins
from skyledger.llm.documents import unwrap_rows, text_or_empty, wrap_rows
from skyledger.llm.steps import CheckpointStore
from skyledger.llm.word_cache import WordCache, word_ends
from skyledger.session import get_shuffle_partitions

_CHUNK_BYTES = 2**22
_SEPARATORS = b" \n"
_WORDS_PER_CALL = 256
_BLOCKS_PER_PARTITION = 4
_ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLAN_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check whether a tokenizer encodes each word and its leading space independently, preserving every byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    consumes_whitespace = (
        t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"])
        for t in config["added_tokens"]
    )
    return (
        (config["normalizer"], pre_tokenizer.get("type"), model.get("type"))
        == (None, "ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or model["continuing_subword_prefix"]
            or model["end_of_word_suffix"]
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(consumes_whitespace)
    )


def _token_byte_lengths(config: dict) -> np.ndarray:
    """Return the byte length of each token in a byte-level vocabulary, indexed by token id."""
    byte_lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int32)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts.to_pylist()
    ]
    return pa.array(ids, pa.list_(pa.int32()))


def _encode_words(
    tokenizer: Tokenizer, token_bytes: np.ndarray, words: pa.Array
) -> pa.ListArray:
    """Encode like ``_encode_texts``, but reduce call overhead by concatenating words where the result is the same."""
    data, offsets = to_utf8_buffers(words)
    is_split_point = ~word_ends(data, _SEPARATORS)[offsets]
    is_split_point[::_WORDS_PER_CALL] = True
    ids = _encode_texts(
        tokenizer, from_utf8_buffers(data, offsets[is_split_point])
    ).values
    return to_list_array(
        np.searchsorted(lengths_to_offsets(token_bytes[ids.to_numpy()]), offsets), ids
    )


def _split_token_ids(
    doc_ids: pa.Array, ids: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    tokens = np.insert(
        ids.flatten().to_numpy(), ids.offsets.to_numpy()[1:], end_id
    ).astype(_ID_TYPE)
    doc_lengths = ids.value_lengths().to_numpy().astype(np.int64) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(ids)), piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": from_utf8_buffers(
                tokens, lengths_to_offsets(end - start) * _ID_TYPE.itemsize, pa.binary()
            ),
        }
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split it into pieces if it exceeds ``capacity`` tokens.

    The first piece holds the remainder and the rest are full length. Returns ``doc_id``, ``piece`` (zero-based),
    ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian uint32 values).

    Null or empty text yields one piece containing only ``end_id``, long texts are not truncated, and invalid UTF-8 is
    replaced with U+FFFD. Rows are processed independently, regardless of ids or duplicates. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer.to_str())
    token_bytes = _token_byte_lengths(config) if _is_plain_byte_bpe(config) else None
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so tokenizer threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = partial(_encode_texts, broadcast_tokenizer.value)
        if token_bytes is not None:
            encode = WordCache(
                partial(_encode_words, broadcast_tokenizer.value, token_bytes),
                _SEPARATORS,
            ).encode
        for batch in split_batches(batches, _CHUNK_BYTES):
            yield _split_token_ids(
                batch["doc_id"], encode(batch["text"]), capacity, end_id
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(tokenize_partition, _PIECES_SCHEMA)


def _build_placements(bin_groups: Iterable[BinGroup]) -> pa.Table:
    """Build one row per bin group and piece length, mapping a range of piece ranks to sequences and offsets."""
    rows, ranks, sequence_id = [], Counter(), 0
    for group in bin_groups:
        offset = 0
        for length, per_bin in group.contents:
            rows.append(
                (
                    length,
                    ranks[length],
                    ranks[length] + group.bins * per_bin,
                    per_bin,
                    sequence_id,
                    offset,
                )
            )
            ranks[length] += group.bins * per_bin
            offset += length * per_bin
        sequence_id += group.bins
    return pa.table(
        dict(
            zip(
                _PLAN_COLUMNS,
                np.array(rows, np.int64).reshape(-1, len(_PLAN_COLUMNS)).T,
            )
        )
    )


def _with_rank(pieces: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Wrap the pieces and add a zero-based ``rank`` within each length.

    Frequent lengths are salted into several blocks. The total is at most one block per length plus a few per partition.
    """
    rows_per_block = (
        sum(counts.values())
        // (_BLOCKS_PER_PARTITION * get_shuffle_partitions(pieces.sparkSession))
        + 1
    )
    block_counts = (
        counts.get(length, 0) // rows_per_block + 1
        for length in range(max(counts, default=0) + 1)
    )
    num_blocks = F.get(
        F.expr(f"array({', '.join(map(str, block_counts))})"),
        F.col("length").cast("int"),
    )
    df = wrap_rows(pieces, "length").withColumn("shuffled", F.xxhash64("row"))
    df = df.withColumn("block", F.pmod("shuffled", num_blocks))
    preceding_rows = F.sum("count").over(
        Window.partitionBy("length").orderBy("block")
    ) - F.col("count")
    block_offsets = (
        df.groupBy("length", "block")
        .count()
        .select("length", "block", preceding_rows.alias("before"))
    )
    rank_in_block = (
        F.row_number().over(Window.partitionBy("length", "block").orderBy("shuffled"))
        - 1
    )
    return df.join(F.broadcast(block_offsets), ["length", "block"]).withColumn(
        "rank", F.col("before") + rank_in_block
    )


def pack_pieces(pieces: DataFrame, capacity: int, groups: int = 128) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it. ``length`` must be between 1 and ``capacity``.

    Sequences are numbered from 0, filled contiguously, and near-minimal in number. Increasing ``groups`` packs tighter
    but takes longer to plan. The result is deterministic for the same input and number of shuffle partitions.

    Rows of equal length are ordered by hash, and duplicate rows are placed separately. Existing columns with the
    same names are overwritten. Empty input returns an empty DataFrame.
    """
    spark = pieces.sparkSession
    with CheckpointStore(spark) as checkpoints:
        pieces = checkpoints.result(pieces)
    counts = dict(pieces.groupBy(F.coalesce("length", F.lit(0))).count().collect())
    # Safe to broadcast: with only a few entries per group and per length, the plan's size depends only on the capacity.
    plan = F.broadcast(
        spark.createDataFrame(_build_placements(plan_bins(counts, capacity, groups)))
    )
    local_rank = F.col("rank") - F.col("first_rank")
    return unwrap_rows(
        _with_rank(pieces, counts)
        .join(plan, "length")
        .filter((local_rank >= 0) & (F.col("rank") < F.col("end_rank"))),
        sequence_id=F.col("first_sequence") + F.floor(local_rank / F.col("each")),
        offset=F.col("first_offset") + local_rank % F.col("each") * F.col("length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one ``ids`` row per sequence, with ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
        "ids"
    )
    mask_cols = F.col("parts.doc_id").alias("doc_ids"), F.col("parts.offset").alias(
        "offsets"
    )
    return (
        packed.groupBy("sequence_id").agg(parts).select("sequence_id", ids, *mask_cols)
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Return the placement of every document piece, replacing ``ids`` with ``ids_crc32`` to avoid shuffling tokens.

    See ``tokenize_and_split`` and ``pack_pieces`` for edge-case handling.
    """
    pieces = tokenize_and_split(docs, tokenizer_path, capacity, end_id)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )
