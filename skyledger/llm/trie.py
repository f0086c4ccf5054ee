"""A double-array trie (Aoe, "An efficient digital search algorithm by using a double-array structure", 1989)."""

from collections import deque
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np

_ALPHABET = 256


class DoubleArrayTrie:
    """Maps non-empty byte strings to integers.

    The child of node ``n`` for byte ``b`` is slot ``base[n] + b``, provided that ``check`` at that slot equals ``n``.
    A transition therefore takes two array reads and can be vectorised over all positions in a text.
    """

    def __init__(self, entries: Mapping[bytes, int]):
        size = 2 * _ALPHABET
        base, check, value = {}, {}, {}
        occupied = bytearray([1]) * _ALPHABET + bytearray(size)
        queue = deque([(0, 0, sorted(entries))])
        first_free = 0
        frontier = 0
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[node] = entries[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            # A single child fits any free slot. Multiple children go near the end, where collisions are less likely.
            first_free = occupied.find(0, first_free)
            slot = first_free if len(children) == 1 else occupied.find(0, frontier)
            min_byte = min(children)
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.find(0, slot + 1)
            base[node], frontier = slot - min_byte, max(frontier, slot)
            size = max(size, slot + _ALPHABET)
            occupied.extend(bytes(max(size + 2 * _ALPHABET - len(occupied), 0)))
            for byte, group in children.items():
                child = base[node] + byte
                occupied[child], check[child] = 1, node
                queue.append((child, depth + 1, group))

        self._base, self._check, self._value = np.zeros(size, np.int32), *np.full(
            (2, size), -1, np.int32
        )
        for array, slot_values in (
            (self._base, base),
            (self._check, check),
            (self._value, value),
        ):
            array[list(slot_values)] = list(slot_values.values())

    def matches(
        self, data: np.ndarray, is_end: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(length, starts, values)`` for the keys found in ``data``, for each length starting at 1.

        Matches never extend past a position where ``is_end`` is true. ``is_end[len(data)]`` must be true.
        """
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        length = 0
        while len(positions):
            children = self._base.take(nodes) + data.take(positions)
            valid_idx = np.flatnonzero(self._check.take(children) == nodes)
            positions = positions.take(valid_idx) + 1
            nodes = children.take(valid_idx)
            length = length + 1
            values = self._value.take(nodes)
            match_idx = np.flatnonzero(values >= 0)
            yield length, positions.take(match_idx) - length, values.take(match_idx)
            active_idx = np.flatnonzero(~is_end.take(positions))
            positions = positions.take(active_idx)
            nodes = nodes.take(active_idx)
