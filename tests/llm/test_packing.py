"""Test tokenisation, splitting and packing against direct tokenizer output and known optimal packings."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm import jobs
from skyledger.llm.bin_packing import best_fit, apply_linear_grouping, plan_bins
from skyledger.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    build_packing_manifest,
)
from skyledger.llm.word_cache import WordCache, resolve_tokenizer_path
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_random_text,
    load_sample_rows,
    with_clashing_columns,
)

TOKENIZER_PATH = resolve_tokenizer_path(jobs.PACKING_VOCABULARY)
FRAGMENTS = [*"a1.é🌧 \n\t\r\u00a0\u2003\u3000\x85\x1c", "  ", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(TOKENIZER_PATH)


def count_bins(runs) -> int:
    return sum(run.bins for run in runs)


def expected_pieces(rows, tokenizer: Tokenizer, capacity: int):
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, zlib.crc32(
                ids[start:end].tobytes()
            )


def get_sequence_lengths(rows, capacity: int) -> list[int]:
    """Return each sequence's token count, asserting that sequences are contiguous and within capacity."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


def test_linear_grouping_creates_equal_sized_groups_and_rounds_up():
    assert apply_linear_grouping({9: 1, 8: 3, 5: 1, 4: 4}, 3) == {9: 3, 8: 3, 4: 3}


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**11)),
    st.integers(1, 20),
)
def test_plan_packs_every_item_once_within_bin_capacity(counts, groups):
    runs = plan_bins(counts, 40, groups)
    packed_counts = Counter()
    for run in runs:
        assert run.bins > 0 and 0 < run.load <= 40
        for length, item_count in run.contents:
            packed_counts[length] += item_count * run.bins
    assert packed_counts == counts


def test_bin_configurations_reach_optimum_on_best_fit_worst_case():
    counts = {510: 6_000, 270: 6_000, 260: 6_000, 230: 12_000}
    assert count_bins(best_fit([], counts, 1_000)) == 11_000
    assert count_bins(plan_bins(counts, 1_000, groups=5, small_share=0.2)) == 9_000


def test_plan_is_near_optimal_when_perfect_packing_exists():
    rng, counts = random.Random(0), Counter()
    for _ in range(20_000):
        counts.update(
            np.diff([0, *sorted(rng.sample(range(1, 1_024), 2)), 1_024]).tolist()
        )
    assert count_bins(plan_bins(counts, 1_024)) <= 20_040


@given(
    st.lists(
        st.lists(
            st.sampled_from([*"a1.é🌧 \n\t\r  　\x85\x1c", "  ", "'s", "<|endoftext|>"])
        ),
        max_size=5,
    )
)
def test_word_cache_matches_full_text_encoding(tokenizer, parts):
    def encode_full_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [tokenizer.encode(text).ids for text in texts.to_pylist()],
            pa.list_(pa.int32()),
        )

    texts = pa.array(map("".join, parts), pa.string())
    cache = WordCache(encode_full_texts, b" \n", capacity=4)
    assert cache.encode(texts) == cache.encode(texts) == encode_full_texts(texts)


def test_handles_edge_cases_and_clashing_columns(spark, tokenizer):
    rows = [
        *EDGE_CASE_ROWS,
        *((10 + extra, " a" * (1_022 + extra), "site") for extra in range(3)),
    ]
    result = build_packing_manifest(
        with_clashing_columns(documents(spark, rows)), TOKENIZER_PATH
    ).collect()
    assert_rows([row[:5] for row in result], expected_pieces(rows, tokenizer, 1_024))
    assert sorted(row.length for row in result if row.doc_id in (10, 11, 12)) == [
        1,
        1_023,
        1_024,
        1_024,
    ]
    get_sequence_lengths(result, 1_024)


def test_token_ids_match_tokenizer_for_mixed_whitespace_and_special_tokens(
    spark, tokenizer
):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=doc_id % 40)))
        for doc_id in range(3_000)
    ]
    pieces = tokenize_and_split(
        documents(spark, rows), TOKENIZER_PATH, 16, 2
    ).withColumn("ids", F.crc32("ids"))
    assert_rows(pieces, expected_pieces(rows, tokenizer, 16))


def test_sequences_preserve_token_ids_when_tokenizer_requires_full_text(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    rows = [(n, make_random_text(n, n % 7, 99).upper()) for n in range(60)]
    sequences = assemble_sequences(
        pack_pieces(tokenize_and_split(documents(spark, rows), path, 32, 7), 32)
    ).collect()
    token_ids_by_doc = {
        doc_id: ids.tolist()
        for row in sequences
        for doc_id, ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        )
    }
    reference_tokenizer = Tokenizer.from_file(path)
    assert token_ids_by_doc == {
        doc_id: [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for doc_id, text in rows
    }


def test_empty_input_returns_no_rows(spark):
    assert build_packing_manifest(documents(spark, []), TOKENIZER_PATH).collect() == []


def test_job_packs_all_tokens_within_one_percent_of_minimum_sequence_count(
    spark, data_dir, tokenizer
):
    result = jobs.best_fit_packing(spark, data_dir).collect()
    assert_rows(
        [row[:5] for row in result],
        expected_pieces(load_sample_rows(data_dir), tokenizer, 1_024),
    )
    lengths = get_sequence_lengths(result, 1_024)
    assert len(lengths) <= 1.01 * sum(lengths) / 1_024 + 2
