"""Lookup tables from 64-bit hashes to rows of counts, stored as sorted arrays that workers memory-map.

A table has one Arrow file per shard, with keys assigned modulo the shard count. Within a shard, a bucket directory
encodes the high bits of the keys, so each key takes four bytes. Value rows are dictionary-encoded.
"""

import os
import re
from collections.abc import Callable
from itertools import pairwise
from uuid import NAMESPACE_URL, uuid4, uuid5

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

from skyledger.llm.arrays import (
    hash_columns,
    to_list_array,
    lengths_to_offsets,
    run_offsets,
)


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard id of each key."""
    return (keys - keys // np.uint64(shards) * np.uint64(shards)).astype(
        np.min_scalar_type(shards)
    )


def _resolve_shard_path(table_uri: str, shard: int) -> tuple[fs.FileSystem, str]:
    # Hadoop and Arrow use different S3 and file URI prefixes, and only Arrow expects local URIs to be escaped.
    uri = re.sub("^s3a:", "s3:", f"{table_uri}/{shard:06}.arrow")
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", uri))


def _split_keys(
    keys: np.ndarray, bucket_bits: int, fingerprint_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    fingerprints = keys << bucket_bits >> 64 - 8 * fingerprint_dtype.itemsize
    return (keys >> 64 - bucket_bits).view(np.int64), fingerprints.astype(
        fingerprint_dtype
    )


def write_shard(
    table_uri: str,
    shard: int,
    keys: np.ndarray,
    columns: np.ndarray,
    whole_keys: bool = False,
) -> None:
    """Write unique, ascending keys and their values to a shard. Each row of ``columns`` holds one value column.

    Without ``whole_keys``, lookups have a false positive rate of about 1 in 300 million. The write is atomic and
    idempotent, so task retries are safe.
    """
    bucket_bits = max(len(keys).bit_length() - 4, 1)
    buckets, fingerprints = _split_keys(
        keys, bucket_bits, np.dtype(np.uint64 if whole_keys else np.uint32)
    )
    encoded = pa.array(hash_columns(columns)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    row_by_code = np.zeros(len(encoded.dictionary), np.int64)
    row_by_code[codes] = np.arange(len(keys))
    arrays = {
        "directory": lengths_to_offsets(
            np.bincount(buckets, minlength=2**bucket_bits)
        ).astype(np.int32),
        "tails": fingerprints,
        "codes": codes.astype(np.min_scalar_type(len(row_by_code))),
        **{f"value_{i}": column[row_by_code] for i, column in enumerate(columns)},
    }
    batch = pa.record_batch(
        {name: to_list_array([0, len(array)], array) for name, array in arrays.items()}
    )
    filesystem, path = _resolve_shard_path(table_uri, shard)
    filesystem.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write(batch)
    filesystem.move(temp_path, path)


def ensure_local_file(filesystem: fs.FileSystem, path: str) -> str:
    """Return a local path suitable for memory mapping, caching remote files on the executor."""
    if isinstance(filesystem, fs.LocalFileSystem):
        return path
    local_path = os.path.join(
        SparkFiles.getRootDirectory(), f"{uuid5(NAMESPACE_URL, path).hex}.arrow"
    )
    if not os.path.exists(local_path):
        temp_path = os.path.abspath(f"{local_path}.{uuid4().hex}")
        fs.copy_files(path, temp_path, source_filesystem=filesystem)
        os.replace(temp_path, local_path)
    return local_path


class _MappedShard:
    def __init__(self, path: str, convert: Callable[[np.ndarray], np.ndarray]):
        with pa.memory_map(path) as source:
            arrays = [
                column.values.to_numpy()
                for column in pa.ipc.open_file(source).get_batch(0).columns
            ]
        self._directory, self._tails, self._codes, *self._values = arrays
        self._convert = convert

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the keys found in this shard and their converted values."""
        buckets, fingerprints = _split_keys(
            keys, len(self._directory).bit_length() - 1, self._tails.dtype
        )
        low = self._directory.take(buckets).astype(np.int64)
        high = self._directory.take(buckets + 1) - 1
        candidates = np.flatnonzero(low <= high)
        low = low.take(candidates)
        high = high.take(candidates)
        fingerprints = fingerprints.take(candidates)
        for power in reversed(range(int((high - low).max(initial=0)).bit_length())):
            probe = np.minimum(low + 2**power, high)
            low += (probe - low) * (self._tails.take(probe) <= fingerprints)
        hits = np.flatnonzero(self._tails.take(low) == fingerprints)
        codes = self._codes.take(low.take(hits))
        return candidates.take(hits), self._convert(
            np.array([column.take(codes) for column in self._values])
        )


class HashArrays:
    """A reader for a sharded lookup table. Shards are memory-mapped lazily and shared by all workers on a host.

    ``convert`` transforms the stored value columns into the ``width`` columns that lookups return.
    """

    def __init__(
        self,
        uri: str,
        shards: int,
        width: int,
        convert: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ):
        self._table = uri
        self._shards = shards
        self._width = width
        self._convert = convert
        self._mapped: dict[int, _MappedShard] = {}

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Look up keys and return a float array of shape ``(width, len(keys))``, with zeros for missing keys."""
        values = np.zeros((self._width, len(keys)))
        shard_ids = shard_of(keys, self._shards)
        order = np.argsort(shard_ids, kind="stable")
        for start, end in pairwise(run_offsets(shard_ids.take(order)).tolist()):
            key_indices = order[start:end]
            shard = int(shard_ids[order[start]])
            if shard not in self._mapped:
                self._mapped[shard] = _MappedShard(
                    ensure_local_file(*_resolve_shard_path(self._table, shard)),
                    self._convert,
                )
            hits, columns = self._mapped[shard].get(keys.take(key_indices))
            for output, column in zip(values, columns):
                output[key_indices.take(hits)] = column
        return values
