"""Intermediate tables, stored in the cluster's shared checkpoint directory to survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.files import Folder


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="skyledger-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting. It gets a temporary folder that ends with the process.
    """
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_temp_dir().name


def _make_unique_name(purpose: str) -> str:
    return f"skyledger-{purpose}-{uuid4().hex}"


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{_make_unique_name(purpose)}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Like ``make_scratch_path``, but delete the path and its contents when the context exits."""
    folder = Folder(spark, get_checkpoint_dir(spark))
    name = _make_unique_name(purpose)
    try:
        yield f"{folder.path}/{name}"
    finally:
        folder.remove(name)


class Scratch:
    """Context manager that tracks intermediate tables and deletes any that remain on exit."""

    def __init__(self, spark: SparkSession, compression: str = "snappy"):
        self._folder = Folder(spark, get_checkpoint_dir(spark))
        self._compression = compression
        self._names: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*self._names)

    def table(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Materialise the rows as a table, truncating lineage and giving the join planner an accurate size."""
        name = _make_unique_name("table")
        path = f"{self._folder.path}/{name}"
        try:
            rows.write.partitionBy(*partition_by).parquet(
                path, compression=self._compression
            )
        except Exception:
            self._folder.remove(name)
            raise
        table = rows.sparkSession.read.schema(rows.schema).parquet(path)
        self._names[table] = name
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables that are no longer needed."""
        for table in tables:
            self._folder.remove(self._names.pop(table))

    def keep(self, table: DataFrame) -> DataFrame:
        """Defer a table's deletion until the application exits, so that lazy results can still read it."""
        self._folder.remove_at_exit(self._names.pop(table))
        return table


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise the rows as a scratch table that is deleted when the application exits."""
    with Scratch(rows.sparkSession) as scratch:
        return scratch.keep(scratch.table(rows))


@contextmanager
def staged(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialise the rows as a scratch table that is deleted when the context exits."""
    with Scratch(rows.sparkSession) as scratch:
        yield scratch.table(rows, *partition_by)
