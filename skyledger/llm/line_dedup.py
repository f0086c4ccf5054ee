"""Deduplicate blocks of lines across a corpus, such as footers, menus and licences.

Texts are split at the local minima of a rolling hash over their line hashes (Bjørner, Blass and Gurevich,
"Content-dependent chunking for differential compression, the local maximum approach", 2010). Boundaries depend only
on nearby lines, so a block is chunked the same way wherever it appears. Only built-in Spark SQL functions are used.
"""

from functools import reduce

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
from skyledger.operators.columns import with_column_no_pushdown


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def _with_chunks(df: DataFrame, window: int, radius: int) -> DataFrame:
    """Split ``row.text`` into a ``chunks`` array with fields ``place``, ``n_lines``, ``text`` and ``multi_line``.

    Each intermediate array is a separate column so that it is computed once per row, not once per element.
    """

    def rolling_hash(line_hash: Column, idx: Column) -> Column:
        preceding = (
            _rotate_left(F.coalesce(F.get("hashes", idx - lag), F.lit(0)), lag)
            for lag in range(1, window)
        )
        return reduce(lambda left, right: left.bitwiseXOR(right), preceding, line_hash)

    def find_boundary(current_hash: Column, idx: Column) -> Column:
        # Local minima are more than `radius` lines apart. Enforce the same minimum length on the first and last chunks.
        in_bounds = idx.between(radius, F.size("rolling") - radius - 2)
        comparisons = (
            current_hash < F.get("rolling", idx + offset)
            for offset in range(-radius, radius + 1)
            if offset
        )
        return F.when(
            reduce(lambda left, right: left & right, comparisons, in_bounds), idx + 1
        )

    def build_chunk(end: Column, chunk_idx: Column) -> Column:
        start = F.coalesce(F.get("ends", chunk_idx - 1), F.lit(0))
        lines = F.slice("lines", start + 1, end - start)
        return F.struct(
            chunk_idx.alias("place"),
            (end - start).alias("n_lines"),
            F.array_join(lines, "\n").alias("text"),
            (F.size(F.filter(lines, lambda line: line.rlike(WORD_PATTERN))) > 1).alias(
                "multi_line"
            ),
        )

    return (
        df.withColumn("lines", F.split(text_or_empty("row.text"), "\n"))
        .withColumn("hashes", F.transform("lines", lambda line: F.xxhash64(line)))
        .withColumn("rolling", F.transform("hashes", rolling_hash))
        .withColumn(
            "ends",
            F.concat(
                F.array_compact(F.transform("rolling", find_boundary)),
                F.array(F.size("lines")),
            ),
        )
        .withColumn("chunks", F.transform("ends", build_chunk))
    )


def _find_first_occurrences(chunked: DataFrame) -> DataFrame:
    """Return, per document, the indices of the multi-line chunks that are the first occurrence of their exact text."""
    # A non-outer explode would make Catalyst duplicate the entire chunking expression in a filter.
    chunks = chunked.select(*DOC_KEY, F.inline_outer("chunks")).filter("multi_line")
    # The hash is a cheap sort key and the text resolves collisions. Duplicates are combined before the shuffle.
    first_seen = chunks.groupBy(F.xxhash64("text"), "text").agg(
        F.min(F.struct(*DOC_KEY, "place")).alias("first")
    )
    return (
        first_seen.select("first.*")
        .groupBy(*DOC_KEY)
        .agg(F.collect_list("place").alias("firsts"))
    )


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1
) -> DataFrame:
    """Remove duplicate multi-line chunks from ``text``, keeping the first occurrence of each.

    The rolling hash covers ``window`` lines, and a chunk ends after each line whose hash is lower than those of the
    ``radius`` lines on either side, so chunks average ``2 * radius + 1`` lines. Only chunks with words on two or
    more lines can be removed. The first occurrence is the earliest one in the document with the lowest id. Adds
    ``n_lines``, ``n_removed_lines`` and ``n_removed_chunks``, overwriting any existing columns with those names.

    Null and empty texts are unchanged, long texts are not truncated, and a text with all chunks removed becomes empty.
    Null ids sort last. Rows with the same id and text are treated as one document and get the same result. Different
    texts with the same id are ordered by hash. Empty input returns an empty DataFrame.
    """
    if not (1 <= window < 64 and radius >= 1):
        raise ValueError("The window must be 1 to 63 lines and the radius at least 1.")
    keyed_docs = wrap_rows(docs, *doc_key_columns())
    with CheckpointStore(docs.sparkSession) as checkpoints:
        # Materialise the aggregate before joining so that AQE can split partitions skewed by heavily duplicated rows.
        first_occurrences = checkpoints.result(
            _find_first_occurrences(_with_chunks(keyed_docs, window, radius))
        )
    chunked = _with_chunks(
        keyed_docs.join(first_occurrences, DOC_KEY, "left"), window, radius
    )
    exempt_indices = F.filter("chunks", lambda chunk: ~chunk["multi_line"])["place"]
    retained_indices = F.sort_array(
        F.concat(exempt_indices, F.coalesce("firsts", F.array()))
    )
    num_retained_lines = F.aggregate("kept.n_lines", F.lit(0), lambda acc, x: acc + x)
    output_cols = {
        "text": F.when(F.col("row.text").isNotNull(), F.array_join("kept.text", "\n")),
        "n_lines": F.size("lines").cast("long"),
        "n_removed_lines": (F.size("lines") - num_retained_lines).cast("long"),
        "n_removed_chunks": (F.size("chunks") - F.size("kept")).cast("long"),
    }
    deduped = chunked.withColumn(
        "kept", F.transform(retained_indices, lambda idx: F.get("chunks", idx))
    )
    edited = with_column_no_pushdown(
        deduped,
        "edit",
        F.struct(*(col.alias(name) for name, col in output_cols.items())),
    )
    return unwrap_rows(edited, **{name: F.col("edit")[name] for name in output_cols})
