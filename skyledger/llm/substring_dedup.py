"""Remove every occurrence of long repeated substrings, using one compressed FM-index per shard.

Passages are partitioned by content, so each is queried only against the index that can contain its duplicates.
Backward search computes its matching statistics, and matches that reach the length threshold mark the spans
to remove.
"""

import numpy as np
from pyspark.sql import DataFrame

from skyledger.llm.fm_index import FMIndex
from skyledger.llm.passages import Shard, find_spans, remove_spans


def all_occurrences(shard: Shard, window: int) -> np.ndarray:
    """Return a (passage, position) mask of the windows that also occur elsewhere in the shard."""
    index = FMIndex(shard.symbols, shard.bounds)
    # Every passage matches itself. That counts as a duplicate only if another passage shares its dictionary entry.
    min_occurrences = np.where(np.bincount(shard.spelling) > 1, 1, 2)
    match_starts = np.flatnonzero(
        index.matching_statistics(shard.symbols, shard.bounds, min_occurrences)
        >= window
    )
    entry_idx = np.searchsorted(shard.bounds, match_starts, "right") - 1
    is_repeated = np.zeros(
        (len(min_occurrences), np.diff(shard.bounds).max() - window + 1), bool
    )
    is_repeated[entry_idx, match_starts - shard.bounds[entry_idx]] = True
    return is_repeated[shard.spelling]


def remove_repeated_substrings(
    docs: DataFrame,
    min_words: int = 35,
    shard_words: int = 1_000_000,
    group_size: int = 512,
) -> DataFrame:
    """Remove from ``text`` every span of at least ``min_words`` words that also occurs at another position.

    All occurrences are removed, including repeats within one text. Words are compared byte for byte, ignoring the
    whitespace between them. Spans are matched against the original input. The result is exact regardless of
    ``shard_words`` and ``group_size``, which only bound per-task memory. Adds ``n_words``, ``n_removed`` and the
    removed ``spans``, replacing existing columns of those names.

    Null, empty and short texts are unchanged, long texts are searched in full, and fully removed texts become empty.
    Ids are ignored, so null ids are allowed and duplicate rows match each other. Empty input gives empty output.
    """
    return remove_spans(
        docs, find_spans(docs, all_occurrences, min_words, shard_words, group_size)
    )
