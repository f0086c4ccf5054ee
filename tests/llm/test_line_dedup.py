"""Test line chunk deduplication against a sequential reference implementation."""

import random

import xxhash

from skyledger.llm import jobs
from skyledger.llm.line_dedup import remove_repeated_chunks
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_paragraph,
    load_sample_rows,
    with_clashing_columns,
    split_words,
)


def split_chunks(text: str, window: int, radius: int) -> list[tuple[str, ...]]:
    lines = text.split("\n")
    hashes = [xxhash.xxh64_intdigest(line.encode(), seed=42) for line in lines]
    rolling_hashes = [2**63] * len(
        lines
    )  # Flip the sign bit so unsigned comparison matches signed ordering.
    for i in range(len(lines)):
        for lag in range(min(window, i + 1)):
            rolling_hashes[i] ^= (
                hashes[i - lag] << lag | hashes[i - lag] >> 64 - lag
            ) % 2**64
    boundaries = [
        i + 1
        for i in range(radius, len(lines) - radius - 1)
        if rolling_hashes[i]
        < min(rolling_hashes[i - radius : i] + rolling_hashes[i + 1 : i + radius + 1])
    ]
    return [
        tuple(lines[start:end])
        for start, end in zip([0, *boundaries], [*boundaries, len(lines)])
    ]


def reference_deduplicate(rows, window: int = 2, radius: int = 1):
    seen = set()
    for doc_id, text in rows:
        retained, removed = [], []
        for chunk in split_chunks(text or "", window, radius):
            is_duplicate = (
                chunk in seen and sum(bool(split_words(line)) for line in chunk) > 1
            )
            (removed if is_duplicate else retained).append(chunk)
            seen.add(chunk)
        deduplicated_text = text and "\n".join(
            line for chunk in retained for line in chunk
        )
        yield doc_id, deduplicated_text, sum(map(len, retained + removed)), sum(
            map(len, removed)
        ), len(removed)


def test_removes_duplicate_blocks_at_any_offset_but_keeps_single_lines(spark):
    block = make_paragraph(0, 30)
    common_line = "one line everywhere"
    rows = [
        (
            n,
            "\n".join(
                [common_line, make_paragraph(n, n), block, make_paragraph(n + 50, 3)]
            ),
        )
        for n in range(1, 9)
    ]
    first_row, *later_rows = (
        remove_repeated_chunks(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert first_row.text == rows[0][1]
    for row, (_, original_text) in zip(later_rows, rows[1:]):
        removed_lines = set(original_text.split("\n")) - set(row.text.split("\n"))
        assert (
            removed_lines <= set(block.split("\n"))
            and len(removed_lines) == row.n_removed_lines >= 20
        )


def test_intra_document_duplicates_and_blank_lines_match_reference(spark):
    rng = random.Random(0)
    rows = [
        (n, "\n".join(rng.choices(["a", "a ", "b\r", "", " "], k=rng.randrange(80))))
        for n in range(100)
    ]
    result = remove_repeated_chunks(
        documents(spark, rows).drop("source"), window=3, radius=2
    )
    assert_rows(result, reference_deduplicate(rows, window=3, radius=2))


def test_handles_edge_cases_and_clashing_columns(spark):
    many_lines = make_paragraph(9, 20_000)
    rows = [*EDGE_CASE_ROWS, (10, many_lines, "site")]
    result = remove_repeated_chunks(
        with_clashing_columns(documents(spark, [*rows, (None, many_lines, None)]))
    )
    expected = [(*row, "lines", "a.b") for row in (*rows, (None, "", None))]
    assert_rows(
        result.filter("n_removed_lines >= 0").select(
            "doc_id", "text", "source", "lines", "`a.b`"
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(documents(spark, [])).collect() == []


def test_job_matches_reference(spark, data_dir):
    assert_rows(
        jobs.line_dedup(spark, data_dir),
        reference_deduplicate(load_sample_rows(data_dir)),
    )
