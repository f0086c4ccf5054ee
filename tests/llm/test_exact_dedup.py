"""Test exact deduplication with the persistent digest index."""

import hashlib

import pyarrow.parquet as pq

from skyledger.llm import jobs
from skyledger.llm.exact_dedup import DigestIndex
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.corpora import LONG_TEXT, documents, with_clashing_columns


def admit_documents(index: DigestIndex, docs):
    return index.admit(docs).drop("text_sha256")


def test_index_persists_across_sessions_and_admit_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "it's an index")
    first_batch = documents(spark, [(1, "a"), (2, "a"), (3, "A"), (4, "a ")])
    expected = [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 4, 1, True)]
    assert_rows(
        admit_documents(DigestIndex(spark, path, buckets=3), first_batch), expected
    )
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    reopened = DigestIndex(spark, path, buckets=5)
    second_batch = documents(spark, [(9, "a"), (5, "b"), (6, "b")])
    for _ in range(2):
        assert_rows(
            admit_documents(reopened, second_batch),
            [(9, 2, 1, False), (5, 6, 2, False), (6, 6, 2, True)],
        )
        assert (reopened.buckets, reopened.entries().count()) == (3, 4)


def test_index_is_bucketed_and_sorted_to_avoid_shuffle_on_join(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    index.admit(documents(spark, [(n, str(n)) for n in range(300)]))
    buckets = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.glob("entries/*.parquet")
    ]
    assert len(buckets) == 3 and all(digests == sorted(digests) for digests in buckets)
    unseen = index.unseen(spark.createDataFrame([(b"x",)], "digest binary"))
    plan = unseen._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_handles_edge_cases_and_clashing_columns(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, LONG_TEXT),
        (4, LONG_TEXT + "."),
        (5, "é"),
        (5, "é"),
        (None, "é"),
        (None, "x"),
        (3, "y"),
    ]
    expected = [
        (2, 2),
        (2, 2),
        (3, 1),
        (4, 1),
        (5, 3),
        (5, 3),
        (5, 3),
        (None, 1),
        (3, 1),
    ]
    assert_rows(
        DigestIndex(spark, str(tmp_path)).admit(
            with_clashing_columns(documents(spark, rows))
        ),
        [
            (
                doc_id,
                keep_id,
                size,
                doc_id == keep_id,
                hashlib.sha256((text or "").encode()).hexdigest(),
            )
            for (doc_id, text), (keep_id, size) in zip(rows, expected)
        ],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert DigestIndex(spark, str(tmp_path)).admit(documents(spark, [])).collect() == []


def test_job_matches_sql_definition(spark, data_dir):
    assert_matches_sql(jobs.exact_dedup(spark, data_dir), "exact_copies", data_dir)
