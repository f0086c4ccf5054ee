"""Small test corpora built from synthetic text."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Names that collide with the operators' intermediate or output columns, plus two that need quoting.
CLASHING_COLUMNS = (
    *(
        "row",
        "doc",
        "version",
        "key",
        "range",
        "size",
        "shard",
        "slot",
        "lines",
        "chunks",
        "kept",
        "edit",
        "spans",
    ),
    *(
        "N_WORDS",
        "n_removed",
        "host",
        "digest",
        "node",
        "root",
        "count",
        "ids",
        "length",
        "score",
        "others",
    ),
    *("a.b", "c d"),
)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed: int, num_words: int, vocab_size: int = 10**9) -> str:
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size):x}" for _ in range(num_words))


def make_paragraph(seed: int, num_lines: int) -> str:
    """Generate ``num_lines`` lines of six random words each."""
    return "\n".join(make_random_text(seed * 1000 + i, 6) for i in range(num_lines))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [dict(zip(SCHEMA.names, (*row, "site"))) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add each of ``CLASHING_COLUMNS`` as a string column whose value is its own name."""
    return docs.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def load_sample_rows(data_dir: str) -> list[tuple[int, str | None]]:
    """Load a sample dataset as ``(doc_id, text)`` tuples sorted by id."""
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


LONG_TEXT = make_random_text(1, 60_000)

EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", ""),
    (3, " \n\t\r\x0b\x0c ", "site"),
    (4, "one", "site"),
    (
        5,
        "Größe naïve ▁marker 日本語 🌧️ x \x00 \x1f\u0085end\r\nsecond  line \n",
        "site",
    ),
    (6, LONG_TEXT, "site"),
    (7, "x" * 20_000, "site"),
    (8, make_paragraph(2, 12), "site"),
    (8, make_paragraph(2, 12), "site"),
    (9, make_paragraph(3, 12), "site"),
    (9, make_paragraph(4, 12), None),
    (None, make_paragraph(5, 12), "site"),
    (-(2**63), make_paragraph(6, 12), "site"),
]
"""Covers nulls in every column, blank and very long texts, a duplicate row, and two texts sharing an id."""
