"""Test the Kneser-Ney model against a recursive, dictionary-based reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs

from skyledger.llm import jobs
from skyledger.llm.hash_arrays import (
    HashArrays,
    ensure_local_file,
    shard_of,
    write_shard,
)
from skyledger.llm.language_model import LanguageModel, discounts, score_documents
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_random_text,
    load_sample_rows,
    with_clashing_columns,
    split_words,
)

START, END = 0, 1


def tokenize(text: str | None) -> list:
    return [*(word.encode().lower() for word in split_words(text)), END]


class ReferenceModel:
    def __init__(self, texts, order: int):
        self.order = order
        self.frequencies = Counter(token for text in texts for token in tokenize(text))
        self.total = self.frequencies.total()
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for size in range(order - 1, 0, -1):
            self.counts[size] = Counter(ngram[1:] for ngram in self.counts[size + 1])
        self.discounts = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for size, counts in self.counts.items():
            counts_of_counts = Counter(counts.values())
            self.discounts[size] = 0, *discounts(
                [counts_of_counts[count] for count in (1, 2, 3, 4)]
            )
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[size][min(count, 3)]

    def grams(self, text):
        padded = [START] * (self.order - 1) + tokenize(text)
        return zip(*(padded[offset:] for offset in range(self.order)))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.frequencies) + 1)
        lower_order_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        count = self.counts[len(ngram)][ngram]
        if not self.totals[context]:
            return lower_order_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.freed[context] * lower_order_prob
        ) / self.totals[context]

    def scores(self, text) -> tuple:
        counts = [self.frequencies[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 0.5) / (self.total + 0.5 * (len(self.frequencies) + 1)))
            for count in counts
        )
        score = sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))
        return len(counts), sum(map(bool, counts)), base_score, score


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert discounts([100, 0, 20, 10]) == discounts([1, 1, 50, 1]) == (0.5, 1.0, 1.5)


@pytest.mark.parametrize("order", [1, 2, 5])
def test_scores_match_reference_for_each_ngram_order(spark, tmp_path, order):
    rows = [
        (
            doc_id,
            f"{make_random_text(doc_id, doc_id % 30, 5)} {make_random_text(doc_id, 4, 200)}",
        )
        for doc_id in range(120)
    ]
    LanguageModel.train(documents(spark, rows[:90]), str(tmp_path / "a model"), order)
    scored = score_documents(
        documents(spark, rows), LanguageModel.load(spark, str(tmp_path / "a model"))
    )
    reference = ReferenceModel([text for _, text in rows[:90]], order)
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    assert_rows(
        scored.select("doc_id", "n_tokens", "n_known", "base_score", "score"), expected
    )
    context = list(reference.grams(rows[20][1]))[6][:-1]
    assert sum(
        reference.probability((*context, token))
        for token in [*reference.frequencies, b"new"]
    ) == pytest.approx(1)
    with pytest.raises(FileExistsError):
        LanguageModel.train(documents(spark, rows), str(tmp_path / "a model"))


def test_handles_edge_cases_and_clashing_columns(spark, tmp_path):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    scored = score_documents(docs, LanguageModel.train(docs, str(tmp_path)))
    reference = ReferenceModel([text for _, text, _ in EDGE_CASE_ROWS], 3)
    expected = [
        (doc_id, "row", *reference.scores(text)) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_rows(
        scored.select("doc_id", "row", "n_tokens", "n_known", "base_score", "score"),
        expected,
    )


def test_model_trained_on_empty_corpus_can_score_documents(spark, tmp_path):
    model = LanguageModel.train(documents(spark, []), str(tmp_path))
    assert score_documents(documents(spark, []), model).collect() == []
    scored = score_documents(documents(spark, [(1, "a b")]), model)
    assert_rows(
        scored.select("n_tokens", "n_known", "base_score", "score", "perplexity"),
        [(3, 0, 0.0, 0.0, 1.0)],
    )


def test_job_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir
):
    rows = load_sample_rows(data_dir)
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in rows}
    reference = ReferenceModel(
        [text for doc_id, text in rows if not held_out[doc_id]], 3
    )
    result = jobs.language_model_scores(spark, data_dir).collect()
    assert_rows(
        [
            (
                r.doc_id,
                r.held_out,
                r.train_tokens,
                r.n_tokens,
                r.n_known,
                r.base_score,
                r.score,
            )
            for r in result
        ],
        [
            (doc_id, held_out[doc_id], reference.total, *reference.scores(text))
            for doc_id, text in rows
        ],
    )
    assert sum(row.score - row.base_score for row in result if row.held_out) > 0


def test_hash_arrays_return_stored_values_and_zero_for_missing_keys(tmp_path):
    keys = np.unique(
        np.random.default_rng(0).integers(2**64, size=40_000, dtype=np.uint64)
    )
    values = np.arange(len(keys)) % 2 * np.arange(len(keys)) ** 3
    for shard in range(3):
        mask = (shard_of(keys, 3) == shard) & (values > 0)
        write_shard(str(tmp_path), shard, keys[mask], values[None, mask])
    assert (
        HashArrays(str(tmp_path), 3, 1).get(keys[::-1])[0].tolist()
        == values[::-1].tolist()
    )


def test_remote_file_is_copied_locally_only_once(spark, tmp_path):
    (tmp_path / "counts").write_bytes(b"first")
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    local_path = ensure_local_file(remote_fs, "counts")
    (tmp_path / "counts").write_bytes(b"second")
    with open(ensure_local_file(remote_fs, "counts"), "rb") as cached_file:
        assert (cached_file.name, cached_file.read()) == (local_path, b"first")
