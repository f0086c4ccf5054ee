"""Column helpers that avoid repeated evaluation of expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(
    df: DataFrame, col_name: str, expression: Column
) -> DataFrame:
    """Add a column for an expensive expression, blocking predicate pushdown on it.

    Catalyst pushes filters through projections by inlining the projected expression, which would
    parse a document once per reference. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(col_name, F.explode(F.array(expression)))
