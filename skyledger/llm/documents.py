"""Helpers for reading a documents table and attaching corpus operator results to its rows.

A documents table has an integer ``doc_id`` and a string ``text``. Both may contain nulls and duplicates. Operators
key each document by ``doc``, its id with null mapped to the maximum long, and ``version``, a 64-bit hash that
distinguishes different texts with the same id. Input columns are nested in a single struct to avoid name
collisions with intermediate columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
"""Matches a word: a run of characters other than ASCII whitespace."""

DOC_KEY = ["doc", "version"]

_MAX_ID = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a dataset directory."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def doc_key_columns() -> list[Column]:
    """Return the expressions that compute the ``DOC_KEY`` columns of a documents table."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return [doc_id.alias("doc"), F.xxhash64(text_or_empty()).alias("version")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and ``text``, with null text replaced by an empty string."""
    return docs.select(*doc_key_columns(), text_or_empty().alias("text"))


def wrap_rows(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and append ``extra_cols``."""
    return docs.select(F.struct("*").alias("row"), *extra_cols)


def unwrap_rows(rows: DataFrame, *names: str, **exprs: Column) -> DataFrame:
    """Flatten the ``row`` struct and append the result columns, replacing input columns of the same name."""
    input_cols = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    result_cols = {name: F.col(name) for name in names} | {
        name: expr.alias(name) for name, expr in exprs.items()
    }
    return rows.select(*(input_cols | result_cols).values())
