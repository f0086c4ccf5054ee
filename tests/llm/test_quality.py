"""Tests for document quality metrics and host-level filtering."""

from collections import Counter

import numpy as np
import pytest

from skyledger.llm import jobs
from skyledger.llm.quality import (
    MEASURES,
    fit_beta_prior,
    evaluate_quality,
    filter_by_quality,
)
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_random_text,
    load_sample_rows,
    with_clashing_columns,
    split_words,
)


def expected_metrics(doc_id: int | None, text: str | None, *_) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
        not failed,
    )


def test_metrics_and_base_rule_thresholds(spark):
    repeated_text = f"{make_random_text(0, 15)} and {make_random_text(0, 15)}"
    rows = [
        (1, "a b c\n#1 <é>\n \n \na b c\na b c \na b c"),
        (2, make_random_text(2, 49)),
        (3, make_random_text(3, 50)),
        (4, f"{repeated_text} {make_random_text(4, 29)}"),
        (5, f"{repeated_text} {make_random_text(5, 28)}"),
    ]
    result = {
        row.doc_id: row for row in evaluate_quality(documents(spark, rows)).collect()
    }
    assert [result[1][name] for name in MEASURES] == [14, 17, 3, 2, 12]
    assert [result[doc_id].base_failed for doc_id in (2, 3, 4, 5)] == [
        True,
        False,
        False,
        True,
    ]


def test_smoothed_failure_rate_drops_large_bad_host_but_keeps_small_one(spark):
    hosts = {f"good{n}": (n % 4, 20) for n in range(12)} | {
        "farm": (40, 60),
        "blog": (2, 3),
    }
    pages = [
        (host, page < failures)
        for host, (failures, size) in hosts.items()
        for page in range(size)
    ]
    rows = [
        (n, make_random_text(n, 60) + " # | $ # & | * #" * is_junk, host)
        for n, (host, is_junk) in enumerate(pages)
    ]
    rates = dict(
        evaluate_quality(documents(spark, rows))
        .select("host", "host_failure_rate")
        .collect()
    )
    assert (
        0
        < rates["good0"]
        < rates["good3"]
        < rates["blog"]
        < 0.5
        < rates["farm"]
        < 2 / 3
    )
    assert_rows(
        filter_by_quality(documents(spark, rows)),
        [row for row in rows if row[2] != "farm"],
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 4_000)
    hosts = zip(sizes.tolist(), rng.binomial(sizes, rng.beta(3, 12, 4_000)).tolist())
    prior = fit_beta_prior(
        spark.createDataFrame(hosts, "documents long, failures long")
    )
    assert prior == pytest.approx((3, 12), rel=0.1)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, make_random_text(n, 60), None) for n in range(10, 14)),
        (14, "a b " * 40_000, "site"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    assert_rows(
        evaluate_quality(docs).select("doc_id", *MEASURES, "base_failed", "kept"),
        [expected_metrics(*r) for r in rows],
    )
    filtered_df = filter_by_quality(docs).select("doc_id", "text", "source", "host")
    assert_rows(
        filtered_df, [(*row, "host") for row in rows if expected_metrics(*row)[-1]]
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_quality_job_matches_reference_implementation(spark, data_dir):
    result = jobs.quality_rules(spark, data_dir).select(
        "doc_id", *MEASURES, "base_failed", "kept"
    )
    assert_rows(result, [expected_metrics(*row) for row in load_sample_rows(data_dir)])
