"""Predefined corpus jobs. Each applies one operator to the full ``documents`` table in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.documents import WORD_PATTERN, read_documents, text_or_empty
from skyledger.llm.exact_dedup import DigestIndex
from skyledger.llm.language_model import LanguageModel, score_documents
from skyledger.llm.line_dedup import remove_repeated_chunks
from skyledger.llm.near_dedup import find_near_duplicate_clusters
from skyledger.llm.packing import build_packing_manifest
from skyledger.llm.quality import evaluate_quality
from skyledger.llm.sharding import assign_shards
from skyledger.llm.substring_dedup import remove_repeated_substrings
from skyledger.llm.suffix_dedup import remove_repeated_passages
from skyledger.llm.unigram import UnigramModel, decode_documents, encode_documents
from skyledger.llm.word_cache import resolve_tokenizer_path
from skyledger.sources.scratch import make_scratch_path

PIECE_VOCABULARY = "piece_bpe_32k.model"
PACKING_VOCABULARY = "byte_bpe_50k.json"


def language_model_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score each document with a trigram model trained on four of five folds, split by a hash of the document id."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", fold.eqNullSafe(1).alias("held_out")
    )
    model = LanguageModel.train(
        docs.filter(~F.col("held_out")), model_dir or make_scratch_path(spark, "model")
    )
    return score_documents(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag the canonical document of each cluster."""
    return find_near_duplicate_clusters(read_documents(spark, data_dir))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur earlier in the corpus."""
    return remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated spans of 35 or more words, and report the removals and a digest of the remaining words."""
    deduped_df = remove_repeated_substrings(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    kept_words = F.array_join(
        F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0), " "
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(kept_words, 256).alias("kept_sha256"),
        "spans",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove multi-line chunks that occur earlier in the corpus."""
    return remove_repeated_chunks(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def sentencepiece_coding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether the text round-trips."""
    model = UnigramModel.load(resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir))
    decoded_df = decode_documents(
        encode_documents(read_documents(spark, data_dir), model),
        model,
        output="decoded",
    )
    lossless = F.col("decoded") == text_or_empty()
    return decoded_df.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_pieces"),
        lossless.alias("round_trip"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and flag whether it and its source pass the quality rules."""
    return evaluate_quality(read_documents(spark, data_dir))


def exact_dedup(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Map each document to the canonical one with identical text. Creates a new index if ``index_dir`` is omitted."""
    return DigestIndex(spark, index_dir or make_scratch_path(spark, "digests")).admit(
        read_documents(spark, data_dir)
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build a manifest that packs document chunks into training sequences of 1,024 tokens."""
    return build_packing_manifest(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir),
    )


def sharding(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign documents to shards balanced by byte size and compute a checksum of each text."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_crc32", F.crc32(text_or_empty().cast("binary"))
    )
    return assign_shards(docs, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
