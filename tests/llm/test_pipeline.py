"""Test the corpus pipeline end to end, running each stage on the previous stage's output."""

from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.sources.scratch import materialise
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_paragraph,
    make_random_text,
    with_clashing_columns,
)


def test_each_stage_removes_only_its_target_content(spark):
    article = make_random_text(20, 300)
    passage = make_random_text(21, 60)
    test_rows = [
        (20, "too short"),
        (21, make_paragraph(22, 20)),
        (22, make_paragraph(22, 20)),
        (23, article),
        (24, f"{article} with a postscript"),
        (25, f"{make_random_text(23, 80)} {passage}"),
        (26, f"{passage} {make_random_text(24, 80)}"),
        *((doc_id, make_random_text(doc_id, 60), None) for doc_id in (27, 28, 29)),
    ]
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS + test_rows))
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    expected = [row[:2] for row in EDGE_CASE_ROWS + test_rows]
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), removed_ids in zip(
        cleaning_stages, [(1, 2, 3, 4, 5, 7, 20), (22,), (8, 24), (26,)], strict=True
    ):
        input_docs = docs
        docs = materialise(stage(spark, docs, ""))
        for doc_id in removed_ids:
            expected.remove(next(row for row in expected if row[0] == doc_id))
        expected += (
            [(26, make_random_text(24, 80))] if name == "suffix_array_dedup" else []
        )
        assert docs.dtypes == input_docs.dtypes
        actual = docs.select("doc_id", "text", "n_chars", "n_removed", "others")
        assert_rows(
            actual,
            [
                (doc_id, text, len(text), "n_removed", "others")
                for doc_id, text in expected
            ],
        )
    assert_rows(
        pack(spark, docs, "").filter("piece = 0").select("doc_id"),
        [row[:1] for row in expected],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
