"""Deduplicate long passages using sparse suffix arrays, keeping the first occurrence.

Only suffixes that start at minimisers are indexed, about one in eighteen for 50-word windows. Each shard sorts its
suffixes and computes the longest common prefix (LCP) of neighbours to extend matches to the right. Sorting the
reversed prefixes at the same positions extends them to the left. A window is a duplicate if the two extensions
together cover it.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from skyledger.llm.passages import Shard, find_spans, remove_spans


@dataclass(frozen=True)
class SparseSuffixArray:
    """The ``rank`` of each indexed suffix, and each rank's LCP length with the previous rank (``common``)."""

    rank: np.ndarray
    common: np.ndarray

    @classmethod
    def build(
        cls,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        direction: int,
    ) -> Self:
        """Sort the sequences read forwards (1) or backwards (-1) from each start. Symbols must be positive."""
        offsets = np.arange(lengths.max() + 1)
        padded = np.where(
            offsets < lengths[:, None],
            symbols.take(starts[:, None] + direction * offsets, mode="clip"),
            0,
        )
        order = np.argsort(padded.astype(">u4").view(f"S{4 * len(offsets)}").ravel())
        sorted_suffixes = padded[order]
        lcp = (
            (sorted_suffixes[1:] != sorted_suffixes[:-1]) | (sorted_suffixes[1:] == 0)
        ).argmax(axis=1)
        return cls(np.argsort(order), np.concatenate([[0], lcp]))

    def groups(self, prefix_length: int) -> np.ndarray:
        """Return a group id per suffix. Ids are equal exactly when the first ``prefix_length`` symbols match."""
        return np.cumsum(self.common < prefix_length)[self.rank]


def later_occurrences(shard: Shard, window: int) -> np.ndarray:
    """Return a (passage, position) mask of the windows that also occur earlier in the shard."""
    n_passages = len(shard.spelling)
    anchors = shard.bounds[shard.spelling] + shard.pivot
    suffix_lengths = shard.bounds[shard.spelling + 1] - anchors
    forward_index = SparseSuffixArray.build(shard.symbols, anchors, suffix_lengths, 1)
    backward_index = SparseSuffixArray.build(
        shard.symbols, anchors - 1, shard.pivot, -1
    )
    is_repeated = np.zeros((n_passages, np.diff(shard.bounds).max() - window + 1), bool)
    for left_length in range(shard.pivot.max() + 1):
        candidates = np.flatnonzero(
            (shard.pivot >= left_length) & (suffix_lengths >= window - left_length)
        )
        match_keys = forward_index.groups(window - left_length) * (
            n_passages + 1
        ) + backward_index.groups(left_length)
        _, first_idx, group_ids = np.unique(
            match_keys[candidates], return_index=True, return_inverse=True
        )
        precedence = shard.precedence[candidates]
        is_repeated[candidates, shard.pivot[candidates] - left_length] = (
            precedence > precedence[first_idx][group_ids]
        )
    return is_repeated


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    shard_words: int = 1_000_000,
    group_size: int = 512,
) -> DataFrame:
    """Remove from ``text`` every span of at least ``min_words`` words that also occurs at an earlier position.

    Earlier means in a document with a lower id, or at a lower offset in the same text. Words are compared byte for
    byte, ignoring the whitespace between them. Spans are matched against the original input. The result is exact
    regardless of ``shard_words`` and ``group_size``, which only bound per-task memory. Adds ``n_words``,
    ``n_removed`` and the removed ``spans``, replacing existing columns of those names.

    Null, empty and short texts are unchanged, long texts are searched in full, and fully removed texts become empty.
    Null ids sort last. Rows with the same id and text count as one document and get the same result. Different
    texts with the same id are ordered by hash. Empty input gives empty output.
    """
    return remove_spans(
        docs, find_spans(docs, later_occurrences, min_words, shard_words, group_size)
    )
