"""Rule-based quality filtering at the document and host level.

If a host mostly serves low-quality documents, all its documents are rejected. Each host's failure rate is shrunk
towards a beta prior fitted to all hosts, so a small host is not rejected over a few bad pages. Only built-in
Spark SQL functions are used, and evaluating the rules does not shuffle any text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.documents import (
    DOC_KEY,
    WORD_PATTERN,
    doc_key_columns,
    unwrap_rows,
    text_or_empty,
    wrap_rows,
)
from skyledger.llm.steps import CheckpointStore

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW = 3
_MIN_PRIOR_STRENGTH = 2.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a document; any violation counts towards its host's failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (2.0, 12.0)
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """Return a predicate on the metric columns that matches documents that are too short or too repetitive."""
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def any_failed(self) -> Column:
        """Return a predicate on the metric columns that matches documents that violate any rule."""
        n_words = F.col("n_words")
        min_length, max_length = self.mean_word_length
        return (
            self.base_failed()
            | (F.col("n_symbols") > self.max_symbols_per_word * n_words)
            | (F.col("n_dup_lines") > self.max_duplicate_line_share * F.col("n_lines"))
            | ~F.col("word_chars").between(min_length * n_words, max_length * n_words)
        )


def _find_adjacent_duplicates(column: str, key) -> Column:
    """Return the elements of a sorted array column that have the same key as an adjacent element."""
    return F.filter(
        column,
        lambda item, i: (key(item) == key(F.get(column, i - 1)))
        | (key(item) == key(F.get(column, i + 1))),
    )


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: the number of ``words`` covered by an n-gram that occurs more than once in the text.

    N-grams are first sorted as longs, with a 32-bit hash in the high bits and the position in the low bits. Only
    those with equal hashes are compared as strings. Each array has its own column to avoid recomputing it per element.
    """

    def hash_ngram(word: Column, start: Column) -> Column:
        next_words = (F.get("words", start + offset) for offset in range(1, _WINDOW))
        return F.shiftleft(F.hash(word, *next_words).cast("long"), 32).bitwiseOR(start)

    def extract_ngram(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.array_join(F.slice("words", start + 1, _WINDOW), " ").alias("text"),
            start.alias("start"),
        )

    first_words = F.slice(
        "words", 1, F.greatest(F.size("words") - (_WINDOW - 1), F.lit(0))
    )
    candidates = _find_adjacent_duplicates("hashed", lambda key: F.shiftright(key, 32))
    covered_counts = F.transform(
        "starts",
        lambda start, i: F.least(F.get("starts", i + 1) - start, F.lit(_WINDOW)),
    )
    return (
        df.withColumn("hashed", F.sort_array(F.transform(first_words, hash_ngram)))
        .withColumn("spelled", F.sort_array(F.transform(candidates, extract_ngram)))
        .withColumn(
            "starts",
            F.sort_array(
                _find_adjacent_duplicates("spelled", lambda ngram: ngram["text"])[
                    "start"
                ]
            ),
        )
        .withColumn(
            "n_repeat_words",
            F.aggregate(covered_counts, F.lit(0), lambda acc, x: acc + x),
        )
    )


def _host(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias("host")


def _compute_quality_metrics(docs: DataFrame, host: str) -> DataFrame:
    tokenised = docs.select(
        "doc_id",
        *doc_key_columns(),
        _host(host),
        F.regexp_count(text_or_empty(), F.lit(_SYMBOL_PATTERN)).alias("n_symbols"),
        F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(
            F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    metrics = _with_repeat_words(tokenised).withColumns(counts)
    return metrics.select(
        "doc_id",
        *DOC_KEY,
        "host",
        *(F.col(name).cast("long") for name in (*MEASURES, "n_lines")),
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior ``(alpha, beta)`` for the failure rate to per-host ``failures`` and ``documents`` counts.

    Uses the beta-binomial method of moments: overdispersion between hosts determines the prior strength. The
    strength is capped at the corpus size, but is never below that of a uniform prior.
    """
    size = F.col("documents").cast("double")
    failures = F.col("failures").cast("double")
    n_hosts, n_docs, n_failures, sum_sq_sizes, weighted_sum_sq_rates = host_stats.agg(
        F.count("*"),
        F.sum(size),
        F.sum(failures),
        F.sum(size * size),
        F.sum(failures * failures / size),
    ).first()
    if not n_hosts:
        return 1.0, 1.0
    mean = n_failures / n_docs
    variance = mean * (1 - mean)
    overdispersion = weighted_sum_sq_rates - n_docs * mean**2 - (n_hosts - 1) * variance
    max_overdispersion = variance * (n_docs - sum_sq_sizes / n_docs - (n_hosts - 1))
    strength = (
        max_overdispersion / overdispersion - 1
        if overdispersion > 0 and max_overdispersion > 0
        else n_docs
    )
    strength = max(min(strength, n_docs), _MIN_PRIOR_STRENGTH)
    return mean * strength, (1 - mean) * strength


def _apply_quality_rules(docs: DataFrame, host: str, rules: QualityRules) -> DataFrame:
    with CheckpointStore(docs.sparkSession) as checkpoints:
        metrics = checkpoints.result(_compute_quality_metrics(docs, host))
        counts = F.count("*").alias("documents"), F.count_if(rules.any_failed()).alias(
            "failures"
        )
        # Materialise the host stats so their size is known and AQE can split a skewed host in the join.
        host_stats = checkpoints.result(metrics.groupBy("host").agg(*counts))
    alpha, beta = fit_beta_prior(host_stats)
    smoothed_rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    host_results = host_stats.select(
        "host",
        smoothed_rate.alias("host_failure_rate"),
        (smoothed_rate > rules.max_host_failure_rate).alias("host_failed"),
    )
    return metrics.join(host_results, "host").withColumns(
        {
            "base_failed": rules.base_failed(),
            "any_failed": rules.any_failed(),
            "kept": ~rules.base_failed() & ~F.col("host_failed"),
        }
    )


def evaluate_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the ``MEASURES``, and the document and host rule results for each input row.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` counts words in trigrams that occur more than once in the text. A document is
    ``kept`` unless it is ``base_failed`` or its host's smoothed failure rate exceeds the threshold.

    Null or empty texts have no words and fail. Long texts are not truncated. Null and empty hosts form one group.
    Duplicate rows each count, null ids are preserved, and other columns are ignored. Empty input gives empty output.
    """
    result_columns = [
        "base_failed",
        "kept",
        "any_failed",
        "host",
        "host_failure_rate",
        "host_failed",
    ]
    return _apply_quality_rules(docs, host, rules).select(
        "doc_id", *MEASURES, *result_columns
    )


def filter_by_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with all columns unchanged."""
    valid_docs = _apply_quality_rules(docs, host, rules).filter("kept")
    return unwrap_rows(
        wrap_rows(docs, *doc_key_columns(), _host(host)).join(
            valid_docs, [*DOC_KEY, "host"], "left_semi"
        )
    )
