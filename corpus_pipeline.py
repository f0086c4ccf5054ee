"""Pipeline from raw documents to packed training sequences: quality filtering, three deduplication stages, packing.

Every stage takes a session, the previous stage's output, and the dataset directory. All but the last preserve the
input columns. Null, empty and duplicate values are handled as documented by each stage's operator, and every stage
accepts an empty DataFrame.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.documents import WORD_PATTERN, read_documents
from skyledger.llm.jobs import PACKING_VOCABULARY
from skyledger.llm.line_dedup import remove_repeated_chunks
from skyledger.llm.near_dedup import drop_near_duplicates
from skyledger.llm.packing import build_packing_manifest
from skyledger.llm.quality import filter_by_quality
from skyledger.llm.steps import CheckpointStore
from skyledger.llm.suffix_dedup import remove_repeated_passages
from skyledger.llm.word_cache import resolve_tokenizer_path


def _apply_text_removal(
    docs: DataFrame,
    remove_text: Callable[[DataFrame], DataFrame],
    removed_count_col: str,
) -> DataFrame:
    """Apply a text removal operator, update ``n_chars``, and drop modified documents that have no words left."""
    passthrough_cols = F.struct("*").dropFields("text").alias("others")
    edited_df = remove_text(docs.select("doc_id", "text", passthrough_cols))
    is_modified = F.col(removed_count_col) > 0
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        columns["n_chars"] = F.when(
            is_modified, F.length("text").cast(n_chars_type)
        ).otherwise(columns["n_chars"])
    should_keep = ~is_modified | F.col("text").rlike(WORD_PATTERN)
    return edited_df.filter(should_keep).select(
        *(value.alias(name) for name, value in columns.items())
    )


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or from a mostly low-quality source."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate blocks of lines, keeping the first occurrence."""
    return _apply_text_removal(docs, remove_repeated_chunks, "n_removed_lines")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence."""
    return _apply_text_removal(docs, remove_repeated_passages, "n_removed")


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens."""
    return build_packing_manifest(docs, resolve_tokenizer_path(PACKING_VOCABULARY))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, checkpointing each result to Parquet for the next stage to read."""
    docs = read_documents(spark, sf_dir)
    previous_checkpoints = []
    with CheckpointStore(spark) as checkpoint_store:
        for _, stage in STAGES:
            docs = checkpoint_store.table(stage(spark, docs, sf_dir))
            checkpoint_store.release(*previous_checkpoints)
            previous_checkpoints = [docs]
        return checkpoint_store.keep(docs)
