"""Test that results are joined back to the correct rows when document ids are not unique."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from skyledger.llm.line_dedup import remove_repeated_chunks
from skyledger.llm.suffix_dedup import remove_repeated_passages
from tests.comparison import assert_rows
from tests.llm.corpora import documents, make_paragraph

PARAMETRIZE_REMOVERS = pytest.mark.parametrize(
    "remove",
    [remove_repeated_chunks, partial(remove_repeated_passages, min_words=2)],
    ids=["chunks", "passages"],
)


@pytest.fixture(scope="module")
def lookalikes(spark) -> list[str]:
    """Find a pair of two-line texts with a 32-bit hash collision, expected among a few hundred thousand texts."""
    id_str = F.col("id").cast("string")
    texts = spark.range(300_000).select(
        F.concat_ws("\n", F.md5(id_str), F.sha1(id_str)).alias("text")
    )
    by_hash = texts.groupBy(F.hash("text")).agg(
        F.min("text").alias("one"), F.max("text").alias("other")
    )
    return list(by_hash.filter("one != other").select("one", "other").first())


@PARAMETRIZE_REMOVERS
def test_distinguishes_texts_with_null_ids_and_colliding_hashes(
    spark, remove, lookalikes
):
    repeated, unique = lookalikes
    result = remove(documents(spark, [(1, repeated), (None, repeated), (None, unique)]))
    assert_rows(
        result.select("doc_id", "text"), [(1, repeated), (None, ""), (None, unique)]
    )


@PARAMETRIZE_REMOVERS
def test_heavily_duplicated_row_uses_skew_join(spark, remove, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    rows = [(None, make_paragraph(1, 100))] * 20 + [
        (doc_id, "a\nb") for doc_id in range(40)
    ]
    result = remove(documents(spark, rows))
    assert sum(bool(row.text) for row in result.collect()) == 21
    result.explain()
    assert "skew=true" in capsys.readouterr().out
