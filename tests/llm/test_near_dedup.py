"""Test weighted MinHash against a brute-force comparison of all documents that share a shingle."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from skyledger.llm import jobs
from skyledger.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from skyledger.llm.weighted_minhash import consistent_samples, weighted_jaccard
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


def expected_clusters(
    rows, search: NearDedupConfig = NearDedupConfig()
) -> dict[int, int]:
    """Map each document id to the lowest id in its connected component of near-duplicates."""
    size = search.shingle_words
    shingles = {}
    inverted_index = defaultdict(list)
    for text in {text or "" for _, text in rows}:
        words = [word.encode().lower() for word in split_words(text)]
        shingles[text] = Counter(
            tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
        )
        for shingle in shingles[text]:
            inverted_index[shingle].append(text)
    pseudocount = 1 + search.smoothing * len(shingles)

    def sum_tf_idf(counts: Counter) -> float:
        return sum(
            n
            * (
                1
                + math.log(
                    (len(shingles) + pseudocount)
                    / (len(inverted_index[s]) + pseudocount)
                )
            )
            for s, n in counts.items()
        )

    clusters = {text: {text} for text in shingles}
    for left, right in {
        pair
        for texts in set(map(tuple, inverted_index.values()))
        for pair in combinations(texts, 2)
    }:
        if sum_tf_idf(
            shingles[left] & shingles[right]
        ) >= search.similarity * sum_tf_idf(shingles[left] | shingles[right]):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    min_id_by_text = {text or "": doc_id for doc_id, text in sorted(rows, reverse=True)}
    return {
        doc_id: min(map(min_id_by_text.get, clusters[text or ""]))
        for doc_id, text in rows
    }


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words = split_words(text)
    rng = random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def collect_clusters(result) -> dict[int, int]:
    return {row.doc_id: row.class_id for row in result.collect()}


@pytest.mark.parametrize("spread", [0.0, 0.2, 1.0, 3.0])
def test_sample_collision_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(0)
    features = np.unique(rng.integers(2**64, size=700, dtype=np.uint64))
    weights = rng.uniform(1, 20, 700).astype(np.float32)
    left = features[:650], weights[:650]
    right = features[50:], (weights * np.exp(rng.normal(0, spread, 700)))[50:].astype(
        np.float32
    )
    collision_rate = np.mean(
        consistent_samples(*left, 4_000) == consistent_samples(*right, 4_000)
    )
    assert collision_rate == pytest.approx(weighted_jaccard(left, right), abs=0.025)


def test_finds_similar_pairs_not_involving_bucket_representative(spark):
    rng = random.Random(0)
    texts = [make_random_text(1, 150), make_random_text(2, 150)]
    for seed in range(130):
        texts.append(
            apply_random_edits(rng.choice(texts), seed, rng.choice([1, 2, 3, 4]))
        )
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    config = NearDedupConfig(bands=6, rows=1, tile_size=7, shard_bytes=20_000)
    expected = expected_clusters(rows, config)
    assert 10 < len(set(expected.values())) < 100
    assert (
        collect_clusters(find_near_duplicate_clusters(documents(spark, rows), config))
        == expected
    )


def test_boilerplate_is_downweighted(spark):
    footer = make_random_text(0, 200)
    rows = [
        (doc_id, f"{make_random_text(doc_id, 20)} {footer}") for doc_id in range(1, 40)
    ]
    rows += [
        (40, make_random_text(40, 220)),
        (41, f"{make_random_text(40, 200).upper()} {make_random_text(41, 20)}"),
    ]
    result = find_near_duplicate_clusters(documents(spark, rows)).filter(
        "class_size > 1"
    )
    assert_rows(result, [(40, 40, 2, True), (41, 40, 2, False)])


def test_handles_edge_cases_and_clashing_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (10, " ONE ", "site"),
        (None, apply_random_edits(LONG_TEXT, 0, 500), "site"),
        (11, LONG_TEXT[:300_000], "site"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    singletons = [
        (doc_id, doc_id, 1, True) for doc_id in (5, 7, 9, 9, 11, -(2**63))
    ] + [(None, 2**63 - 1, 1, True)]
    blank = [(1, 1, 3, True), (2, 1, 3, False), (3, 1, 3, False)]
    pairs = [
        (4, 4, 2, True),
        (10, 4, 2, False),
        (6, 6, 2, True),
        (None, 6, 2, False),
        (8, 8, 2, True),
        (8, 8, 2, True),
    ]
    assert_rows(find_near_duplicate_clusters(docs), singletons + blank + pairs)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id"),
        [(doc_id,) for doc_id in (1, 4, 5, 6, 7, 8, 9, 9, 11, None, -(2**63))],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_clusters(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, data_dir):
    assert collect_clusters(
        jobs.minhash_near_dedup(spark, data_dir)
    ) == expected_clusters(load_sample_rows(data_dir))
