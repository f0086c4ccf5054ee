"""Checkpoint tables for jobs with corpus-sized shuffles."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.scratch import Scratch

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each action in this context as soon as the action completes.

    Otherwise they remain until garbage collection, and disk usage accumulates across the job's steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


class CheckpointStore(Scratch):
    """Zstd-compressed scratch tables whose upstream shuffle files are deleted after each write."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, compression="zstd")

    def table(self, df: DataFrame, *partition_by: str) -> DataFrame:
        with freeing_shuffles(df.sparkSession):
            return super().table(df, *partition_by)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as a table that is retained after the context exits."""
        return self.keep(self.table(df))
