"""Top-N selection, deduplication and global row numbering.

Top-N selection and deduplication filter map-side, so each map task shuffles only the requested number of
rows even for a hot key. ``deduplicate_by_max`` can skip this filtering to save a downstream shuffle.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.sources.scratch import staged

# monotonically_increasing_id() stores the row index in the lower 33 bits and the partition id above them.
_ROW_BITS = 33


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def deduplicate_by_max(
    rows: DataFrame, keys: Sequence[str], *order_cols: str, gather: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the highest ``order_cols`` values per key. Tied rows must be identical.

    ``gather`` is a subset of ``keys`` to repartition by first. Duplicates are then shuffled too, but a later join or
    aggregation on these columns needs no second shuffle, and keeping related rows adjacent improves compression.
    """
    if gather:
        rows = rows.repartition(*gather)
    if len(order_cols) > 1:
        return top_n_per_key(
            rows, keys, [F.desc(name) for name in order_cols], 1, "_rank"
        ).drop("_rank")
    # Aggregate each column separately rather than as a struct, so numeric columns use hash aggregation with no sort.
    agg_exprs = [
        F.max_by(name, order_cols[0]).alias(name)
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*agg_exprs)


@contextmanager
def numbered(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> Iterator[DataFrame]:
    """Yield the rows with a global, 1-based row number in column ``name``, following the given order.

    Rows are numbered within each partition of a range sort and staged, so task retries cannot change the numbers.
    Partition row counts then provide the global offsets. The result is valid only inside the ``with`` block.
    """
    with staged(
        rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    ) as sorted_rows:
        partition_id = F.shiftright(name, _ROW_BITS).cast("int")
        row_counts = dict(sorted_rows.groupBy(partition_id).count().collect())
        offsets = accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
        )
        partition_offset = F.get(
            F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"),
            partition_id,
        )
        yield sorted_rows.withColumn(
            name, partition_offset + F.col(name) % 2**_ROW_BITS
        )
