"""Tests for unigram tokenisation using a reference Viterbi search, the SentencePiece decoder and exact round trips."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from skyledger.llm import jobs
from skyledger.llm.trie import DoubleArrayTrie
from skyledger.llm.unigram import UnigramModel, decode_documents, encode_documents
from skyledger.llm.word_cache import resolve_tokenizer_path
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    load_sample_rows,
    with_clashing_columns,
)

BYTE_PIECES = [f"<0x{byte:02X}>" for byte in range(256)]


@pytest.fixture(scope="module")
def model():
    return UnigramModel.load(resolve_tokenizer_path(jobs.PIECE_VOCABULARY))


def make_small_model(scores: dict[str, float]) -> UnigramModel:
    return UnigramModel(
        ["</s>", *BYTE_PIECES, *scores], [None] * 257 + list(scores.values())
    )


def encode_texts(model: UnigramModel, texts: list[str]) -> list[list[int]]:
    return pa.concat_arrays(model.encode([pa.array(texts)])).to_pylist()


def find_best_segmentation(text: str, scores: dict[str, float]) -> list[str]:
    escaped = f" {text}".replace(" ", "▁") if text else ""
    fallback_score = min(scores.values()) - 10
    best_paths = [(0.0, [])]
    for end in range(1, len(escaped) + 1):
        candidates = [
            (
                best_paths[start][0] + scores[escaped[start:end]],
                [*best_paths[start][1], escaped[start:end]],
            )
            for start in range(max(end - 16, 0), end)
            if escaped[start:end] in scores
        ]
        if escaped[end - 1] not in scores:
            byte_pieces = [BYTE_PIECES[byte] for byte in f" {text}"[end - 1].encode()]
            candidates.append(
                (
                    best_paths[-1][0] + fallback_score * len(byte_pieces),
                    best_paths[-1][1] + byte_pieces,
                )
            )
        best_paths.append(max(candidates, key=lambda candidate: round(candidate[0], 6)))
    return best_paths[-1][1]


@given(st.sets(st.binary(min_size=1, max_size=3), max_size=40), st.binary(max_size=10))
def test_trie_finds_all_key_occurrences(keys, noise):
    key_ids = {key: key_id for key_id, key in enumerate(keys)}
    data = noise + b"".join(keys)
    is_end = np.arange(len(data) + 1) == len(data)
    matches = DoubleArrayTrie(key_ids).matches(np.frombuffer(data, np.uint8), is_end)
    actual = {
        (start, length, key_id)
        for length, starts, ids in matches
        for start, key_id in zip(starts, ids)
    }
    occurrences = (
        (start, key)
        for key in keys
        for start in range(len(data))
        if data.startswith(key, start)
    )
    assert actual == {(start, len(key), key_ids[key]) for start, key in occurrences}


def test_prefers_highest_total_score_over_longest_match():
    model = make_small_model(
        {
            "▁": -1.0,
            "▁ab": -2.0,
            "▁a": -2.0,
            "bc": -2.0,
            "a": -4.0,
            "b": -4.0,
            "c": -4.0,
        }
    )
    (ids,) = encode_texts(model, ["abc é"])
    assert [model.pieces[piece_id] for piece_id in ids] == [
        "▁a",
        "bc",
        "▁",
        "<0xC3>",
        "<0xA9>",
    ]


@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4),
        st.integers(-9, -1).map(float),
        min_size=1,
        max_size=25,
    ),
    st.lists(st.text("abé 🌧", max_size=20), min_size=1, max_size=4),
)
def test_segmentation_matches_reference_for_any_vocabulary(scores, texts):
    model = make_small_model(scores)
    actual = [
        [model.pieces[piece_id] for piece_id in ids]
        for ids in encode_texts(model, texts)
    ]
    assert actual == [find_best_segmentation(text, scores) for text in texts]


@given(
    st.lists(
        st.text(max_size=30) | st.text(" ▁\n<s>a", max_size=8), min_size=1, max_size=4
    )
)
def test_encode_decode_round_trip_is_lossless(model, texts):
    assert (
        pa.concat_arrays(model.decode(model.encode([pa.array(texts)]))).to_pylist()
        == texts
    )


def test_decode_handles_nulls_control_pieces_and_invalid_utf8():
    ids = pa.array(
        [None, [], [257, None, 0, 257], [1 + 0xC3, 257]], pa.list_(pa.int32())
    )
    assert next(make_small_model({"▁a": -1.5}).decode([ids])).to_pylist() == [
        "",
        "",
        "a a",
        "� a",
    ]


def test_scores_are_normalised_and_byte_pieces_are_required(model):
    assert sum(
        math.exp(score) for score in model.scores if score is not None
    ) == pytest.approx(1)
    with pytest.raises(ValueError, match="every byte"):
        UnigramModel(["a"], [-1.0])


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    encoded_df = encode_documents(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), model
    )
    result = decode_documents(encoded_df.drop("text"), model).select(
        "doc_id", "text", "row"
    )
    assert_rows(
        result, [(doc_id, text or "", "row") for doc_id, text, _ in EDGE_CASE_ROWS]
    )


def test_empty_input_returns_no_rows(spark, model):
    assert (
        decode_documents(encode_documents(documents(spark, []), model), model).collect()
        == []
    )


def test_job_produces_optimal_segmentations_decodable_by_sentencepiece(
    spark, data_dir, model
):
    result = {
        row.doc_id: row for row in jobs.sentencepiece_coding(spark, data_dir).collect()
    }
    texts = {doc_id: text or "" for doc_id, text in load_sample_rows(data_dir)}
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(jobs.PIECE_VOCABULARY)
    )
    assert {
        doc_id: processor.decode(row.ids) for doc_id, row in result.items()
    } == texts
    assert all(
        row.round_trip and row.n_pieces == len(row.ids) for row in result.values()
    )
    scores = {
        piece: score
        for piece, score in zip(model.pieces, model.scores)
        if score is not None
    }
    for doc_id in list(texts)[:30]:
        assert [
            model.pieces[piece_id] for piece_id in result[doc_id].ids
        ] == find_best_segmentation(texts[doc_id], scores)
