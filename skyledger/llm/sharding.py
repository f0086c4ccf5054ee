"""Range-partition a corpus into shards of nearly equal byte size using sampled splitters, as in sample sort.

Keys are sampled with probability proportional to record size, and the sample quantiles split the key space into
many more ranges than shards. Exact range sizes are then computed, skewed ranges are resampled and subdivided, and
consecutive ranges are assigned to shards. All row-level work uses built-in Spark SQL. Only the sample and one
aggregate per range, both bounded by the parameters, are collected to the driver.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.documents import unwrap_rows, text_or_empty, wrap_rows
from skyledger.sources.scratch import materialise, staged

# Number of low key bits used to salt duplicate texts. The high bits hold the text hash.
_COPY_BITS = 20
_SAMPLES_PER_RANGE = 32
_SKEW_FACTOR = 2.0


@dataclass(frozen=True)
class _Ranges:
    """Sorted splitters, the byte and row counts of each range, and the indices of the skewed ranges."""

    splitters: list[int]
    totals: list[tuple[int, int]]
    overfull: list[int]


def _salt_duplicates(records: DataFrame, row_id: Column) -> DataFrame:
    """Set ``copy`` to a hash of ``row_id`` and salt the low bits of ``key`` with it to separate duplicate texts."""
    text_hash = F.shiftleft(F.shiftright("key", _COPY_BITS), _COPY_BITS)
    salt = F.pmod("copy", F.lit(2**_COPY_BITS))
    return records.withColumn("copy", F.xxhash64(row_id)).withColumn(
        "key", text_hash + salt
    )


def _long_array_lit(values: Sequence[int]) -> Column:
    return F.expr(
        f"CAST(array({', '.join(f'{value}L' for value in values)}) AS ARRAY<BIGINT>)"
    )


def _range_of_key(splitters: Sequence[int]) -> Column:
    """Find the range index of ``key`` by binary search: the number of sorted splitters at or below it."""
    splitter_array = _long_array_lit(splitters)
    strides = _long_array_lit(
        [2**power for power in reversed(range(len(splitters).bit_length()))]
    ).cast("array<int>")

    def advance(idx: Column, stride: Column) -> Column:
        return F.when(
            F.get(splitter_array, idx + stride - 1) <= F.col("key"), idx + stride
        ).otherwise(idx)

    return F.aggregate(strides, F.lit(0), advance)


def _is_in_skewed_range(ranges: _Ranges) -> Column:
    return F.array_contains(
        _long_array_lit(ranges.overfull), _range_of_key(ranges.splitters)
    )


def _estimate_quantiles(records: DataFrame, range_bytes: float, seed: int) -> set[int]:
    """Return keys spaced about ``range_bytes`` apart, estimated from a size-weighted sample."""
    bytes_per_sample = range_bytes / _SAMPLES_PER_RANGE
    # Sample per row rather than per key: thousands of rows can share a key when a text is heavily duplicated.
    uniform = F.shiftrightunsigned(F.xxhash64("key", "copy", F.lit(seed)), 11) / 2**53
    sampled_records = records.filter(uniform * bytes_per_sample < F.col("size"))
    sample = sorted(
        sampled_records.groupBy("key")
        .agg(F.sum(F.greatest("size", F.lit(bytes_per_sample))))
        .collect()
    )
    range_ids = (
        offset // range_bytes
        for offset in accumulate((weight for _, weight in sample), initial=0.0)
    )
    return {
        key
        for (key, _), (before, after) in zip(sample[1:], pairwise(range_ids))
        if after > before
    }


def _compute_range_sizes(
    sizes: DataFrame, splitters: list[int], range_bytes: float
) -> _Ranges:
    with_range = sizes.withColumn("range", _range_of_key(splitters))
    range_stats = (
        with_range.groupBy("range")
        .agg(F.sum("size"), F.count("*"), F.max("size"))
        .collect()
    )
    totals = {idx: (size, n_rows) for idx, size, n_rows, _ in range_stats}
    skewed_ranges = [
        idx
        for idx, size, _, max_size in range_stats
        if size - max_size > _SKEW_FACTOR * range_bytes
    ]
    return _Ranges(
        splitters,
        [totals.get(idx, (0, 0)) for idx in range(len(splitters) + 1)],
        skewed_ranges,
    )


def _build_balanced_ranges(records: DataFrame, n_ranges: int) -> _Ranges:
    """Build about ``n_ranges`` ranges, subdividing skewed ranges as far as their keys allow."""
    with staged(records.select("key", "copy", "size")) as sizes:
        range_bytes = max((sizes.agg(F.sum("size")).first()[0] or 0) / n_ranges, 1.0)
        # Clear the salt bits to keep duplicate texts together. Only subdividing a skewed range may separate them.
        initial_splitters = {
            key >> _COPY_BITS << _COPY_BITS
            for key in _estimate_quantiles(sizes, range_bytes, seed=0)
        }
        ranges = _compute_range_sizes(sizes, sorted(initial_splitters), range_bytes)
        while ranges.overfull:
            new_splitters = _estimate_quantiles(
                sizes.filter(_is_in_skewed_range(ranges)), range_bytes, seed=1
            )
            if new_splitters.issubset(ranges.splitters):
                break
            ranges = _compute_range_sizes(
                sizes, sorted(new_splitters.union(ranges.splitters)), range_bytes
            )
    return ranges


def _assign_ranges_to_shards(
    totals: Sequence[tuple[int, int]], shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard, chosen by its byte midpoint, and the slot of its first row in that shard."""
    corpus_bytes = max(sum(size for size, _ in totals), 1)
    shard_ids = []
    first_slots = []
    rows_per_shard = Counter()
    byte_offset = 0
    for size, n_rows in totals:
        shard = min((2 * byte_offset + size) * shards // (2 * corpus_bytes), shards - 1)
        shard_ids.append(shard)
        first_slots.append(rows_per_shard[shard])
        rows_per_shard[shard] += n_rows
        byte_offset += size
    return shard_ids, first_slots


def assign_shards(
    docs: DataFrame, shards: int, ranges_per_shard: int = 64
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``shard`` and ``slot`` (consecutive from 0 within each shard).

    Rows are ordered by text hash, which shuffles the corpus deterministically and keeps duplicate texts adjacent.
    Duplicates share a shard unless they skew a range at a shard boundary. A shard deviates from its target size by
    at most about one range. Slots are numbered per range, so no single task has to process a whole shard.

    Null texts are treated as empty. A text larger than the target shard size is not split and may leave a shard
    empty. Null ids are treated like any other. Rows with the same id and text each get a slot, and are salted by
    input position if they skew a range. Existing columns of the same names are replaced. Empty input gives empty output.
    """
    if min(shards, ranges_per_shard) < 1:
        raise ValueError("There must be at least one shard and one range per shard.")
    size = (F.octet_length(text_or_empty()).cast("long") + 1).alias("size")
    text_hash = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 1).alias("key")
    records = _salt_duplicates(
        wrap_rows(docs, "doc_id", size, text_hash), F.col("doc_id")
    )
    ranges = _build_balanced_ranges(records, shards * ranges_per_shard)
    if ranges.overfull:
        # Materialise the generated ids so a task retry cannot assign different ones.
        resalted = materialise(
            _salt_duplicates(
                records.filter(_is_in_skewed_range(ranges)),
                F.monotonically_increasing_id(),
            )
        )
        records = records.filter(~_is_in_skewed_range(ranges)).union(resalted)
        ranges = _build_balanced_ranges(records, shards * ranges_per_shard)
    shard_id, first_slot = (
        F.get(_long_array_lit(values), "range")
        for values in _assign_ranges_to_shards(ranges.totals, shards)
    )
    row_offset = (
        F.row_number().over(Window.partitionBy("range").orderBy("key", "doc_id")) - 1
    )
    with_range = records.withColumn("range", _range_of_key(ranges.splitters))
    return unwrap_rows(
        with_range, "size", shard=shard_id.cast("int"), slot=first_slot + row_offset
    )


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write the documents to a new Parquet directory partitioned by ``shard``, with each file sorted by ``slot``."""
    assign_shards(docs, shards).sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
