"""Tests for the query plan and scratch table properties that the corpus jobs need in order to scale."""

import re
from pathlib import Path

import pytest
from pyspark import TaskContext

from skyledger.llm import jobs
from skyledger.llm.language_model import LanguageModel, score_documents
from skyledger.sources.scratch import Scratch, get_checkpoint_dir
from tests.comparison import assert_rows
from tests.llm.corpora import documents, make_paragraph, make_random_text


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, [(n, make_paragraph(n % 7, 12)) for n in range(10)]).write.parquet(
        str(path / "documents.parquet")
    )
    return str(path)


@pytest.fixture
def plans_of(spark, corpus_dir, configure, monkeypatch, capsys):
    """Return a function that captures the query plans of a job's result and all its scratch tables.

    Automatic broadcast joins are disabled to simulate large tables.
    """
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    write_table = Scratch.table
    monkeypatch.setattr(
        Scratch,
        "table",
        lambda self, df: df.explain("formatted") or write_table(self, df),
    )
    return (
        lambda job: job(spark, corpus_dir).explain("formatted")
        or capsys.readouterr().out
    )


def get_shuffled_columns(plans: str) -> set[str]:
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\n(Input .*)", plans)))
    )


@pytest.mark.parametrize(
    "job", [jobs.quality_rules, jobs.exact_dedup, jobs.line_dedup, jobs.sharding]
)
def test_native_jobs_avoid_python_udfs_and_cross_joins(plans_of, job):
    plans = plans_of(job)
    assert "Scan parquet" in plans and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", plans
    )
    assert job is jobs.line_dedup or get_shuffled_columns(plans).isdisjoint(
        {"text", "ids", "row"}
    )


def test_sentencepiece_job_encodes_and_decodes_once_without_shuffle(plans_of):
    plans = plans_of(jobs.sentencepiece_coding)
    assert plans.count(") ArrowEvalPython") == 2 and "Exchange" not in plans


def test_packing_tokenises_once_without_shuffling_tokens(plans_of):
    plans = plans_of(jobs.best_fit_packing)
    assert plans.count(") MapInArrow") == 1 and "SinglePartition" not in plans
    assert get_shuffled_columns(plans).isdisjoint({"text", "ids"})


def test_job_cleans_up_all_scratch_tables_except_result(spark, corpus_dir):
    paths_before = set(Path(get_checkpoint_dir(spark)).iterdir())
    jobs.suffix_array_dedup(spark, corpus_dir)
    assert len(set(Path(get_checkpoint_dir(spark)).iterdir()) - paths_before) == 1


def test_reducer_retry_after_shard_write_does_not_change_scores(
    spark, tmp_path, monkeypatch
):
    def flaky_map_in_arrow(
        df, func, schema, map_in_arrow=type(spark.range(0)).mapInArrow
    ):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise InterruptedError

        return map_in_arrow(df, fail_first_attempt, schema)

    docs = documents(spark, [(n, make_random_text(n, 40, 9)) for n in range(30)])
    expected = score_documents(
        docs, LanguageModel.train(docs, str(tmp_path / "calm"), order=2)
    )
    monkeypatch.setattr(type(docs), "mapInArrow", flaky_map_in_arrow)
    assert_rows(
        score_documents(
            docs, LanguageModel.train(docs, str(tmp_path / "stormy"), order=2)
        ),
        expected,
    )
