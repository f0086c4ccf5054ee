"""Tests for sharding by sampled range boundaries."""

import zlib
from collections import Counter, defaultdict

import pytest

from skyledger.llm import jobs
from skyledger.llm.__main__ import main
from skyledger.llm.sharding import assign_shards, write_shards
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_random_text,
    load_sample_rows,
    with_clashing_columns,
)


def get_shard_sizes(rows) -> list[int]:
    """Assert that each shard's slots are contiguous from zero and return the shard sizes in bytes."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [sizes[shard] for shard in range(max(sizes) + 1)]


def test_splits_hot_key_and_colocates_small_duplicate_groups(spark):
    rows = [(n, make_random_text(n // 2, n // 2 % 40 + 1)) for n in range(4_000)]
    rows += [(n, make_random_text(-5, 20)) for n in range(4_000, 6_000)]
    result = assign_shards(documents(spark, rows), 8).collect()
    sizes = get_shard_sizes(result)
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.04)
    shard_by_doc = {row.doc_id: row.shard for row in result}
    assert all(shard_by_doc[n] == shard_by_doc[n + 1] for n in range(0, 4_000, 2))
    assert_rows(assign_shards(documents(spark, rows[::-1]).repartition(7), 8), result)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    result = assign_shards(with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), 4)
    assert len(get_shard_sizes(result.collect())) <= 4
    expected = [
        (doc_id, text, "key", "range", len((text or "").encode()) + 1)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_rows(result.select("doc_id", "text", "key", "range", "size"), expected)


def test_balances_shards_with_identical_rows(spark):
    rows = [(None, "copy")] * 1_000 + [(n, f"{n:04}") for n in range(2_000)]
    result = assign_shards(with_clashing_columns(documents(spark, rows)), 8).collect()
    assert get_shard_sizes(result) == pytest.approx([15_000 / 8] * 8, rel=0.04)
    assert_rows([(row.doc_id, row.text) for row in result], rows)


def test_balances_shards_when_duplicates_far_outnumber_keys(spark, monkeypatch):
    monkeypatch.setattr("skyledger.llm.sharding._COPY_BITS", 8)
    duplicates_df = spark.range(400_000).selectExpr("id AS doc_id", "'copy' AS text")
    counts = (
        assign_shards(duplicates_df, 4, ranges_per_shard=16)
        .groupBy("shard")
        .count()
        .collect()
    )
    assert [count for _, count in counts] == pytest.approx([100_000] * 4, rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 16).collect() == []


def test_written_shards_contain_all_documents(spark, tmp_path):
    rows = [(n, make_random_text(n, 5)) for n in range(200)]
    write_shards(documents(spark, rows), str(tmp_path / "shards"), 3)
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text"), rows
    )


def test_cli_passes_job_options_and_saves_result(spark, data_dir, tmp_path):
    main(["sharding", data_dir, "--shards", "2", "--save", str(tmp_path / "places")])
    assert_rows(
        spark.read.parquet(str(tmp_path / "places")).select("shard").distinct(),
        [(0,), (1,)],
    )


def test_sharding_job_balances_bytes_across_sixteen_shards(spark, data_dir):
    result = jobs.sharding(spark, data_dir).collect()
    sizes = get_shard_sizes(result)
    max_doc_size = max(row.size for row in result)
    assert sizes == pytest.approx([sum(sizes) / 16] * 16, rel=0.04, abs=max_doc_size)
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text in load_sample_rows(data_dir)
    ]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded_docs
    ]
    assert_rows(
        [
            (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
            for row in result
        ],
        expected,
    )
