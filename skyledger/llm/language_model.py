"""Score texts with an interpolated modified Kneser-Ney n-gram model.

Smoothing follows Chen and Goodman, "An empirical study of smoothing techniques for language modeling" (1998).
The model is not pruned. Workers memory-map the stored counts, so scoring requires no shuffle.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.arrays import hash_columns, text_chunk_slices
from skyledger.llm.documents import unwrap_rows, text_or_empty, wrap_rows
from skyledger.llm.hash_arrays import HashArrays
from skyledger.llm.ngram_counts import (
    Vocabulary,
    count_ngrams,
    count_words,
    ngram_table_path,
)
from skyledger.llm.steps import freeing_shuffles
from skyledger.sources.files import Folder

_SUMMARY = "model.json"
_CHUNK_BYTES = 2**21
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


def discounts(count_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4.

    Falls back to the standard defaults (0.5, 1.0, 1.5) when there are too few n-grams for a valid estimate.
    """
    if not all(count_of_counts):
        return _DEFAULT_DISCOUNTS
    scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    estimates = tuple(
        k - (k + 1) * scale * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _DEFAULT_DISCOUNTS


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model stored in a directory accessible to all executors. ``spectra`` holds per-order count stats."""

    path: str
    shards: int
    train_tokens: int
    distinct_tokens: int
    spectra: list[list[int]]

    @classmethod
    def train(
        cls, docs: DataFrame, path: str, order: int = 3, shard_bytes: int = 6_000_000
    ) -> Self:
        """Train a model in a new directory, using one reducer and file per order for every ``shard_bytes`` of text.

        Tokens are ASCII-lowercased words plus an end-of-text token. Null text is treated as empty and has one token.
        Duplicate rows are all counted. Empty input yields an empty vocabulary, and every token gets probability 1.
        """
        spark = docs.sparkSession
        folder = Folder(docs.sparkSession, path)
        if order < 1:
            raise ValueError("The order must be at least 1.")
        if folder.exists(_SUMMARY):
            raise FileExistsError(f"{path} already holds a model.")
        texts = docs.select(text_or_empty().alias("text"))
        total_bytes = (
            texts.agg(F.sum(F.octet_length("text").cast("long") + 1)).first()[0] or 0
        )
        shards = max(
            -(-total_bytes // shard_bytes), spark.sparkContext.defaultParallelism
        )
        with freeing_shuffles(spark):
            totals = count_words(texts, folder.uri, shards)
            model = cls(
                folder.uri,
                shards,
                *totals,
                count_ngrams(texts, folder.uri, shards, order),
            )
        folder.write_text(_SUMMARY, json.dumps(asdict(model)))
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a fully trained model from ``path``, even if its directory has moved since training."""
        folder = Folder(spark, path)
        return cls(**json.loads(folder.read_text(_SUMMARY)) | {"path": folder.uri})


class _Scorer:
    """Worker-side scorer for a stored model."""

    def __init__(
        self,
        path: str,
        shards: int,
        train_tokens: int,
        distinct_tokens: int,
        spectra: list[list[int]],
    ):
        self._vocabulary = Vocabulary(path, shards)
        self._outcomes = distinct_tokens + 1
        self._smoothed_total = train_tokens + 0.5 * self._outcomes
        self._discounts = [
            np.array([0, *discounts(count_of_counts)])
            for _, _, *count_of_counts in spectra
        ]
        total, distinct, once, twice, *_ = spectra[0]
        self._empty_context = total, self._discounts[0][1:] @ [
            once,
            twice,
            distinct - once - twice,
        ]
        widths = [3] * (len(spectra) - 1) + [1]
        self._tables = [
            HashArrays(
                ngram_table_path(path, order),
                shards,
                width,
                partial(self._weights, order),
            )
            for order, width in enumerate(widths, 1)
        ]

    def _weights(self, order: int, tallies: np.ndarray) -> list[np.ndarray]:
        """Return each n-gram's discounted count and, below the highest order, its context total and backoff mass."""
        discounted = tallies[0] - self._discounts[order - 1].take(
            tallies[0], mode="clip"
        )
        if order == len(self._discounts):
            return [discounted]
        return [
            discounted,
            tallies[1],
            (self._discounts[order][1:, None] * tallies[2:]).sum(axis=0),
        ]

    def _probabilities(
        self, ids: np.ndarray, token_positions: np.ndarray
    ) -> np.ndarray:
        probs = np.full(len(ids), 1 / self._outcomes)
        context_total, backoff_mass = (
            np.full(len(ids), float(value)) for value in self._empty_context
        )
        for order, table in enumerate(self._tables, 1):
            # Tokens with an unseen context back off to the lower-order probability.
            idx = np.flatnonzero(context_total)
            ngrams = pa.array(
                hash_columns(ids.take(idx - lag) for lag in reversed(range(order)))
            ).dictionary_encode()
            discounted, *context_stats = table.get(ngrams.dictionary.to_numpy()).take(
                ngrams.indices.to_numpy(), axis=1
            )
            probs[idx] = (
                discounted + backoff_mass.take(idx) * probs.take(idx)
            ) / context_total.take(idx)
            if context_stats:
                next_context_stats = np.zeros((2, len(ids) + 1))
                next_context_stats[0, idx + 1], next_context_stats[1, idx + 1] = (
                    context_stats
                )
                context_total, backoff_mass = next_context_stats[:, :-1]
        return probs.take(token_positions)

    def scores(self, texts: pa.Array) -> pa.StructArray:
        """Return the token counts and the baseline and model log10 probabilities for each text."""
        ids, token_positions, counts, offsets = self._vocabulary.padded_ids(
            texts, len(self._tables)
        )
        token_metrics = {
            "n_known": (counts > 0).astype(np.int64),
            "base_score": np.log10((counts + 0.5) / self._smoothed_total),
            "score": np.log10(self._probabilities(ids, token_positions)),
        }
        sums = {
            name: np.add.reduceat(values, offsets[:-1])
            for name, values in token_metrics.items()
        }
        return pa.record_batch({"n_tokens": np.diff(offsets)} | sums).to_struct_array()


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the log10 probability (``score``) and ``perplexity`` of each document's full text.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, a baseline log10 probability
    from a unigram model with add-0.5 smoothing. All out-of-vocabulary words map to a single unknown token.

    Null or empty text is scored as a single end-of-text token. Rows are scored independently, regardless of ids or
    duplicates. Existing columns with the same names are overwritten. Empty input returns an empty DataFrame.
    """
    model_metadata = asdict(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(**model_metadata)
        for texts in batches:
            for chunk_slice in text_chunk_slices(texts, _CHUNK_BYTES):
                yield scorer.scores(texts[chunk_slice])

    # Marked nondeterministic only to stop Catalyst from evaluating the UDF twice when a filter follows.
    scored = wrap_rows(
        docs,
        F.arrow_udf(score, _SCORES_SCHEMA)
        .asNondeterministic()(text_or_empty())
        .alias("scores"),
    )
    score_cols = {
        name: F.col("scores")[name]
        for name in ("n_tokens", "n_known", "base_score", "score")
    }
    return unwrap_rows(
        scored,
        **score_cols,
        perplexity=F.pow(10.0, -score_cols["score"] / score_cols["n_tokens"]),
    )
