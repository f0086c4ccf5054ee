"""Tests for suffix-array and FM-index deduplication against a brute-force sliding-window search."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm import jobs
from skyledger.llm.arrays import lengths_to_offsets
from skyledger.llm.fm_index import FMIndex, WaveletTree
from skyledger.llm.passages import find_spans, remove_spans
from skyledger.llm.substring_dedup import all_occurrences, remove_repeated_substrings
from skyledger.llm.suffix_dedup import remove_repeated_passages
from tests.comparison import assert_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_random_text,
    load_sample_rows,
    with_clashing_columns,
    split_words,
)

PARAMETRIZE_REMOVERS = pytest.mark.parametrize(
    "remove", [remove_repeated_passages, remove_repeated_substrings]
)
SEQUENCES = st.lists(st.text("abc", min_size=1, max_size=14), min_size=1, max_size=6)


def expected_remaining_words(
    rows, window: int, keep_first: bool
) -> dict[int, list[str]]:
    """Return each document's words after brute-force deduplication. Rows must be sorted by document ID."""
    words_by_doc = {doc_id: split_words(text) for doc_id, text in rows}
    window_hashes = {
        doc_id: [
            hash(tuple(words[start : start + window]))
            for start in range(len(words) - window + 1)
        ]
        for doc_id, words in words_by_doc.items()
    }
    total_counts = Counter(key for keys in window_hashes.values() for key in keys)
    seen_counts = Counter()
    remaining = {}
    for doc_id, words in words_by_doc.items():
        duplicate_mask = np.zeros(len(words), bool)
        for start, key in enumerate(window_hashes[doc_id]):
            seen_counts[key] += 1
            if (seen_counts if keep_first else total_counts)[key] > 1:
                duplicate_mask[start : start + window] = True
        remaining[doc_id] = [
            word
            for word, is_duplicate in zip(words, duplicate_mask)
            if not is_duplicate
        ]
    return remaining


def encode_symbols(sequences: list[str], alphabet: list[str]):
    symbols = [alphabet.index(letter) + 1 for letter in "".join(sequences)]
    return np.array(symbols, np.int32), lengths_to_offsets(
        np.array([len(sequence) for sequence in sequences])
    )


@given(
    SEQUENCES,
    st.lists(st.text("abcd", max_size=14), min_size=1, max_size=4),
    st.integers(1, 3),
)
def test_matching_statistics_match_brute_force(corpus, queries, min_count):
    corpus_symbols = sorted(set("".join(corpus)))
    alphabet = corpus_symbols + sorted(set("abcd") - set(corpus_symbols))
    occurrences = Counter(
        text[a:b]
        for text in corpus
        for a in range(len(text))
        for b in range(a + 1, len(text) + 1)
    )
    expected = [
        sum(
            occurrences[query[start:end]] >= min_count
            for end in range(start + 1, len(query) + 1)
        )
        for query in queries
        for start in range(len(query))
    ]
    index = FMIndex(*encode_symbols(corpus, alphabet))
    assert (
        index.matching_statistics(
            *encode_symbols(queries, alphabet), np.full(len(queries), min_count)
        ).tolist()
        == expected
    )


def test_wavelet_tree_rank_counts_common_and_rare_symbols():
    rng = np.random.default_rng(0)
    _, sequence = np.unique(rng.zipf(1.3, 5_000), return_inverse=True)
    symbols = rng.integers(sequence.max() + 1, size=300)
    positions = rng.integers(5_001, size=300)
    expected = [
        (sequence[:position] == symbol).sum()
        for symbol, position in zip(symbols, positions)
    ]
    assert (
        WaveletTree(sequence).rank(symbols, positions[None, :])[0].tolist() == expected
    )


@PARAMETRIZE_REMOVERS
@pytest.mark.parametrize("window, vocabulary", [(1, 3000), (7, 4), (12, 2)])
def test_finds_all_duplicates_with_small_shards_and_salted_anchors(
    spark, remove, window, vocabulary
):
    rng = random.Random(window)
    rows = [
        (doc_id, make_random_text(doc_id, rng.randrange(60), vocabulary))
        for doc_id in range(90)
    ]
    rows += [(90, "a " * 200), (91, "a b c " * 50), (92, rows[5][1])]
    result = remove(
        documents(spark, rows), window, shard_words=300, group_size=3
    ).collect()
    expected = expected_remaining_words(
        rows, window, keep_first=remove is remove_repeated_passages
    )
    assert {row.doc_id: split_words(row.text) for row in result} == expected
    assert all(
        row.n_removed == sum(span.length for span in row.spans) for row in result
    )
    assert all(
        row.n_words - row.n_removed == len(expected[row.doc_id]) for row in result
    )


def test_removes_passages_at_length_threshold_and_preserves_surrounding_text(spark):
    at_threshold = make_random_text(1, 50)
    below_threshold = make_random_text(2, 49)
    rows = [
        (3, f"Up\ttop.\n\n{at_threshold.replace(' ', '  ')}\nand  below\n"),
        (1, f"{below_threshold} first {at_threshold}"),
        (2, f"{below_threshold} second\n {at_threshold} \n"),
        (4, f" {at_threshold} "),
    ]
    result = {
        row.doc_id: (row.text, row.spans)
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }
    assert result == {
        1: (rows[1][1], []),
        2: (f"{below_threshold} second", [(50, 50)]),
        3: ("Up\ttop.\n\nand  below\n", [(2, 50)]),
        4: ("", [(0, 50)]),
    }


@PARAMETRIZE_REMOVERS
def test_handles_edge_case_rows_and_column_name_collisions(spark, remove):
    suffix = " ".join(split_words(LONG_TEXT)[-60:])
    rows = [*EDGE_CASE_ROWS, (None, suffix, "site")]
    result = remove(with_clashing_columns(documents(spark, rows)))
    replacements = {suffix: ""}
    if remove is remove_repeated_substrings:
        replacements |= {
            LONG_TEXT: LONG_TEXT.removesuffix(f" {suffix}"),
            EDGE_CASE_ROWS[7][1]: "",
        }
    assert_rows(
        result.select("doc_id", "text", "source", "n_words", "row", "`a.b`"),
        [
            (
                doc_id,
                replacements.get(text, text),
                source,
                len(split_words(text)),
                "row",
                "a.b",
            )
            for doc_id, text, source in rows
        ],
    )


def test_heavily_duplicated_row_does_not_skew_shards(spark):
    def find_with_size_check(shard, window):
        assert len(shard.spelling) < 100
        return all_occurrences(shard, window)

    docs = documents(spark, [(None, "a b c")] * 2_000 + [(1, "d e f")])
    spans = find_spans(
        docs, find_with_size_check, window=3, shard_words=300, group_size=3
    )
    assert_rows(
        remove_spans(docs, spans).groupBy("text").count(), [("", 2_000), ("d e f", 1)]
    )


@PARAMETRIZE_REMOVERS
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).collect() == []


def test_suffix_array_job_matches_brute_force(spark, data_dir):
    expected = expected_remaining_words(load_sample_rows(data_dir), 50, keep_first=True)
    assert {
        row.doc_id: split_words(row.text)
        for row in jobs.suffix_array_dedup(spark, data_dir).collect()
    } == expected


def test_substring_job_matches_brute_force(spark, data_dir):
    rows = load_sample_rows(data_dir)
    n_words = {doc_id: len(split_words(text)) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            n_words[doc_id],
            n_words[doc_id] - len(remaining),
            hashlib.sha256(" ".join(remaining).encode()).hexdigest(),
        )
        for doc_id, remaining in expected_remaining_words(
            rows, 35, keep_first=False
        ).items()
    ]
    assert_rows(jobs.substring_dedup(spark, data_dir).drop("spans"), expected)
