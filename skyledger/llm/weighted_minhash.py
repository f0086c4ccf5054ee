"""Weighted Jaccard similarity and the weighted MinHash signatures that estimate it.

Signatures use improved consistent weighted sampling (ICWS) from Ioffe, "Improved consistent sampling, weighted
minhash and L1 sketching" (2010).
"""

import numpy as np

from skyledger.llm.arrays import GOLDEN_RATIO_64, hash_columns, mix64

_FEATURE_BATCH_SIZE = 256


def weighted_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return sum(min weights) / sum(max weights) for two non-empty sparse vectors with sorted features."""
    (left_features, left_weights), (right_features, right_weights) = left, right
    idx = np.minimum(
        np.searchsorted(right_features, left_features), len(right_features) - 1
    )
    intersection = np.minimum(left_weights, right_weights[idx])[
        right_features[idx] == left_features
    ].sum(dtype=float)
    return intersection / (
        left_weights.sum(dtype=float) + right_weights.sum(dtype=float) - intersection
    )


def _bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    return (bits.astype(np.float32) + 0.5) * np.float32(2**-16)


def consistent_samples(
    features: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Draw ``count`` ICWS samples of hashed features. Two vectors' collision probability equals their similarity.

    Each feature's random values are derived from its hash, so they are deterministic and need no lookup table.
    """
    features = features.view(np.uint64)
    seeds = mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64)[:, None]
    sample_idx = np.arange(count)
    min_score = np.full(count, np.inf)
    best_feature = np.zeros(count, np.uint64)
    best_level = np.zeros(count, np.int64)
    for start in range(0, len(features), _FEATURE_BATCH_SIZE):
        batch = slice(start, start + _FEATURE_BATCH_SIZE)
        bits = mix64(features[batch] ^ seeds)
        uniform = _bits_to_uniform(bits.view(np.uint16))
        # The negative log of the product of two uniform variates is distributed as Gamma(2, 1).
        step, scale = (
            -np.log(uniform[:, offset::4] * uniform[:, offset + 1 :: 4])
            for offset in (0, 2)
        )
        shift = _bits_to_uniform(
            ((bits ^ bits >> 29) * GOLDEN_RATIO_64 >> 48).astype(np.uint16)
        )
        levels = np.floor(np.log(weights[batch]) / step + shift)
        scores = np.log(scale) - step * (levels - shift + 1)
        best = scores.argmin(axis=1)
        improved = np.flatnonzero(scores[sample_idx, best] < min_score)
        min_score[improved], best_level[improved] = (
            scores[improved, best[improved]],
            levels[improved, best[improved]],
        )
        best_feature[improved] = features[batch][best[improved]]
    return hash_columns([best_feature, best_level])


def band_keys(
    features: np.ndarray, weights: np.ndarray, num_bands: int, band_size: int
) -> np.ndarray:
    """Return one LSH key per band. Vectors with similarity s share a given key with probability s ** band_size."""
    samples = consistent_samples(features, weights, num_bands * band_size).reshape(
        band_size, num_bands
    )
    return hash_columns([np.arange(num_bands), *samples]).view(np.int64)
