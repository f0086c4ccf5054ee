"""Vectorised word splitting and hashing, performed directly on Arrow buffers."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    from_utf8_buffers,
    to_utf8_buffers,
)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """Words delimited by ASCII whitespace, indexed consecutively across a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` covers bytes ``offsets[t]:offsets[t + 1]`` and words
    ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts into words. The input must not contain nulls."""
        data, offsets = to_utf8_buffers(texts)
        in_word = np.zeros(len(data) + 2, bool)
        in_word[1:-1] = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        is_continuation = in_word[:-1] & in_word[1:]
        is_continuation[offsets] = False
        starts = np.flatnonzero(in_word[1:] ^ is_continuation)
        ends = np.flatnonzero(in_word[:-1] ^ is_continuation)
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_block(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            content = uint64_view[starts] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            return mix64(content + remaining.view(np.uint64) * GOLDEN_RATIO_64)

        lengths = self.ends - self.starts
        hashes = hash_block(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, extra_blocks)
        block_offset = 8 * concat_ranges(1, extra_blocks)
        np.add.at(
            hashes,
            word_idx,
            hash_block(
                self.starts[word_idx] + block_offset, lengths[word_idx] - block_offset
            ),
        )
        return hashes

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the words as 1-based ids, which are equal if and only if the bytes are equal."""
        boundaries = np.column_stack([self.starts, self.ends]).ravel()
        words_and_gaps = from_utf8_buffers(
            self.data, np.append(boundaries, len(self.data))
        )
        return (
            words_and_gaps.take(np.arange(0, len(boundaries), 2))
            .dictionary_encode()
            .indices.to_numpy()
            + 1
        )

    def quote(self, first_word: np.ndarray, num_words: np.ndarray | int) -> pa.Array:
        """Extract the text span of ``num_words`` words starting at each ``first_word`` index."""
        sizes = self.ends[first_word + num_words - 1] - self.starts[first_word]
        return from_utf8_buffers(
            self.data[concat_ranges(self.starts[first_word], sizes)],
            lengths_to_offsets(sizes),
        )


def _polynomial_hash(hashes: np.ndarray, size: int) -> np.ndarray:
    if size == 1:
        return hashes
    step = size // 2
    half_hashes = _polynomial_hash(hashes, step)
    combined = (
        half_hashes[:-step] * np.uint64(pow(int(GOLDEN_RATIO_64), step, 2**64))
        + half_hashes[step:]
    )
    return (
        combined[:-1] * GOLDEN_RATIO_64 + hashes[size - 1 :] if size % 2 else combined
    )


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words at each position. The caller must skip n-grams that cross text boundaries."""
    return mix64(_polynomial_hash(hashes, size))
