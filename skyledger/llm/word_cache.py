"""Tokenise each distinct word once per task instead of once per occurrence."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import to_list_array, from_utf8_buffers, to_utf8_buffers

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0xC2, 0x80, 0x81, 0x9A]


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def word_ends(data: np.ndarray, separators: bytes) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking separators that are guaranteed not to follow whitespace."""
    is_end = np.zeros(len(data) + 1, bool)
    for separator in separators:
        is_end[2:-1] |= data[2:] == separator
    ends = np.flatnonzero(is_end)
    prev_bytes = data[ends - 1]
    is_end[
        ends[
            (prev_bytes <= 0x20)
            | ((prev_bytes >= 0x80) & np.isin(data[ends - 2], _WIDE_SPACE_BYTES))
        ]
    ] = False
    return is_end


class WordCache:
    """Encodes and caches words individually, for tokenizers whose tokens never span a word and the following space.

    A word includes its leading whitespace. ``encode_words`` maps an array of words to lists of ids, and
    ``separators`` are the whitespace bytes before which a text may be split. ``capacity`` limits the cached words.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        separators: bytes,
        capacity: int = 1_000_000,
    ):
        self._encode_words = encode_words
        self._separators = separators
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and inserting cache misses. Words must be distinct."""
        if len(self._words) > self._capacity:
            # Evict the newest entries, since frequent words tend to be seen first.
            self._words, self._ids = (
                self._words[: self._capacity // 2],
                self._ids[: self._capacity // 2],
            )
        word_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[word_indices] = np.arange(len(self._words))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        return cache_indices

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. The input must not contain nulls."""
        data, offsets = to_utf8_buffers(texts)
        is_boundary = word_ends(data, self._separators)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_utf8_buffers(data, boundaries).dictionary_encode()
        cache_indices = self._places(words.dictionary)
        ids_by_word = self._ids.take(cache_indices[words.indices.to_numpy()])
        return to_list_array(
            ids_by_word.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
            ids_by_word.values,
        )
