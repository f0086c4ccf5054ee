"""A compressed FM-index over the word sequences of one shard, with search vectorised across queries.

The Burrows-Wheeler transform is stored in a wavelet tree shaped by symbol frequency and laid out level by level
(Claude, Navarro and Ordóñez, "The wavelet matrix", 2015). Matching statistics follow Ohlebusch, Gog and Kügel,
"Computing matching statistics and maximal exact matches on compressed full-text indexes" (2010).
"""

import numpy as np

from skyledger.llm.arrays import lengths_to_offsets, run_offsets


class BitVector:
    """A packed bit vector that supports rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(len(bits) // 64 * 8 + 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )
        self.zeros = len(bits) - int(self._ones_before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        lower_bits = self._words.take(word_idx) << (64 - (positions & 63)).view(
            np.uint64
        )
        return self._ones_before.take(word_idx) + np.bitwise_count(lower_bits)


class WaveletTree:
    """A wavelet tree that compresses a sequence to roughly its entropy and supports rank queries.

    Every symbol up to the maximum must occur. A symbol's depth is its Shannon code length. Leaves come last on
    each level, so a level's bits cover a prefix of the sequence as partitioned by the level above.
    """

    def __init__(self, sequence: np.ndarray):
        counts = np.bincount(sequence)
        self._depths = np.ceil(np.log2(len(sequence) / counts)).astype(np.uint8)
        self._codes = np.zeros(len(counts), np.int32)
        nodes = np.zeros(1, np.int32)
        for level in range(self._depths.max()):
            leaves = np.flatnonzero(self._depths == level + 1)
            children = np.concatenate([nodes, nodes | 1 << level])
            nodes, self._codes[leaves] = np.split(
                children, [len(children) - len(leaves)]
            )

        self._levels = []
        codes = self._codes[sequence]
        for next_level_size in len(sequence) - np.cumsum(
            np.bincount(self._depths, counts)[1:]
        ).astype(int):
            bits = (codes & 1 << len(self._levels)) != 0
            self._levels.append(BitVector(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])[
                :next_level_size
            ]
        self._leaf_starts = self._descend(
            np.arange(len(counts)), np.zeros((1, len(counts)), np.int64)
        )[0]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        depths = self._depths[symbols]
        order = np.argsort(depths, kind="stable")
        codes = self._codes[symbols[order]]
        cursors = positions.take(order, axis=1)
        for level, num_finished in enumerate(np.cumsum(np.bincount(depths))[:-1]):
            bits = self._levels[level]
            active = cursors[:, num_finished:]
            ones = bits.rank(active)
            active -= ones
            active += (codes[num_finished:] >> level & 1) * (ones + bits.zeros - active)
        leaf_positions = np.empty_like(cursors)
        leaf_positions[:, order] = cursors
        return leaf_positions

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each position in ``positions[:, i]``."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]


class MinimumTree:
    """A min segment tree for next-smaller-value queries. Values must end in zero and thresholds must be positive."""

    def __init__(self, values: np.ndarray):
        self._levels = [
            np.pad(values, (0, 2 ** len(values).bit_length() - len(values)))
        ]
        while len(self._levels[-1]) > 1:
            self._levels.append(
                np.minimum(self._levels[-1][::2], self._levels[-1][1::2])
            )

    def next_below(
        self, starts: np.ndarray, thresholds: np.ndarray, level: int = 0
    ) -> np.ndarray:
        """Return the first position at or after each start whose value is below the corresponding threshold."""
        minima = self._levels[level]
        positions = np.where(minima[starts] < thresholds, starts, starts | 1)
        unresolved = np.flatnonzero(minima[positions] >= thresholds)
        if len(unresolved):
            left_child = 2 * self.next_below(
                (starts[unresolved] >> 1) + 1, thresholds[unresolved], level + 1
            )
            positions[unresolved] = left_child + (
                minima[left_child] >= thresholds[unresolved]
            )
        return positions


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array of zero-terminated sequences.

    Uses prefix doubling, re-sorting only the suffixes that are still tied. Each terminator is treated as unique.
    """
    size = len(text)
    keys = np.where(text == 0, np.arange(size) - size, text)
    order = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size, np.int32)
    rank_history = []
    while True:
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        offsets = run_offsets(keys[key_order])
        run_lengths = np.diff(offsets)
        rank[suffixes] = np.repeat(tied[offsets[:-1]], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        if not len(tied):
            break
        keys = (
            rank[order[tied]].astype(np.int64) << 32
            | rank[order[tied] + 2 ** len(rank_history)]
        )
        rank_history.append(rank.copy())

    lcp = np.zeros(size - 1, np.int64)
    for power, rank in reversed(list(enumerate(rank_history))):
        lcp += (rank[order[:-1] + lcp] == rank[order[1:] + lcp]) * 2**power
    return order, np.concatenate([[0], lcp])


class FMIndex:
    """An FM-index of the sequences ``symbols[offsets[i]:offsets[i + 1]]``, with symbol ids contiguous from 1.

    Neither the sequences nor their suffix array are retained.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        text = np.insert(symbols, offsets[1:], 0)
        order, lcp = suffix_array(text)
        self._size = len(text)
        self._first_rows = lengths_to_offsets(np.bincount(text))
        self._preceding = WaveletTree(text[order - 1])
        self._common = np.append(lcp, 0).astype(np.min_scalar_type(lcp.max()))
        self._downwards, self._upwards = MinimumTree(self._common), MinimumTree(
            self._common[::-1]
        )

    def _extend(self, intervals: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Run one backward search step: prepend a symbol to each match and return the new suffix array intervals."""
        in_alphabet = symbols < len(self._first_rows) - 1
        symbols = symbols * in_alphabet
        return (
            self._first_rows[symbols] + self._preceding.rank(symbols, intervals)
        ) * in_alphabet

    def _shorten(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP intervals and lengths: each match's longest prefix that has more occurrences."""
        lengths = self._common[intervals].max(axis=0)
        parents = np.repeat([[0], [self._size]], len(lengths), axis=1)
        nonroot = np.flatnonzero(lengths)
        parents[0, nonroot] = self._size - self._upwards.next_below(
            self._size - intervals[0, nonroot], lengths[nonroot]
        )
        parents[1, nonroot] = self._downwards.next_below(
            intervals[1, nonroot], lengths[nonroot]
        )
        return parents, lengths

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length from each position, requiring ``min_counts[i]`` occurrences for query i."""
        match_lengths = np.zeros(len(symbols), np.int32)
        start = offsets[:-1]
        pos = offsets[1:] - 1
        length = np.zeros(len(min_counts), np.int32)
        intervals = np.repeat([[0], [self._size]], len(min_counts), axis=1)
        while len(active := np.flatnonzero(pos >= start)):
            start = start[active]
            pos = pos[active]
            length = length[active]
            min_counts = min_counts[active]
            intervals = intervals.take(active, axis=1)
            extended = self._extend(intervals, symbols[pos])
            is_match = extended[1] - extended[0] >= min_counts
            needs_retry = ~is_match & (length > 0)
            intervals = np.where(is_match, extended, intervals)
            length = length + is_match
            match_lengths[pos] = length
            pos -= ~needs_retry
            if needs_retry.any():
                intervals[:, needs_retry], length[needs_retry] = self._shorten(
                    intervals[:, needs_retry]
                )
        return match_lengths
