"""Transactional Parquet tables, partitioned by day.

Plain Parquet has no delete or update, and overwriting a partition in place loses rows if the job fails
partway. Every write therefore goes to a new folder, ``<table>/<write id>/day=<date>``, and a manifest
in ``commits/`` lists the folders that make up each table. Publishing the next manifest updates all
tables atomically. A single writer is assumed; a concurrent writer fails when it tries to commit.
"""

import dataclasses
import json
import logging
import time
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import timedelta
from threading import RLock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.schemas import Table
from skyledger.sources.files import Folder
from skyledger.sources.sizing import read_parquet

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
"""Spark's partition value for rows with a null day. It sorts after every date."""

Days = Collection[str] | None
"""Partition filter: ISO dates, ``NULL_PARTITION``, or subpartitions as ``<date>.<part>``. None selects all."""

Transform = Callable[[DataFrame], DataFrame]

_LOG = logging.getLogger(__name__)


def _day_expr(table: Table) -> Column:
    return F.expr(table.day).cast("date")


def _partition_expr(table: Table) -> Column:
    if not table.part:
        return _day_expr(table)
    return F.concat(
        _day_expr(table).cast("string"),
        F.expr(f"coalesce('.' || cast({table.part} as string), '')"),
    )


def collect_days(table: Table, df: DataFrame) -> set[str]:
    """Collect the table's day partition values for the rows in ``df``."""
    days_df = (
        df.select(_day_expr(table).alias("day"))
        .distinct()
        .select(F.col("day").cast("string"))
    )
    return {day or NULL_PARTITION for (day,) in days_df.collect()}


def conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Cast to the table's schema by column name, filling missing columns with null and dropping extra ones."""
    available = set(df.columns)
    return df.selectExpr(
        *(
            f"cast({col if col in available else 'null'} as {dtype}) as {col}"
            for col, dtype in table.columns.items()
        )
    )


def _parse_partition(folder: str) -> str:
    return folder.rpartition("=")[2]


def _parse_day(folder: str) -> str:
    return _parse_partition(folder).partition(".")[0]


def _commit_path(version: int) -> str:
    return f"commits/{version:012d}.json"


class Warehouse:
    """A set of tables under one root folder. Changes must be made inside ``with warehouse.transaction():``.

    ``read`` returns a snapshot that stays valid for as long as its files exist. Folders written by this instance
    are deleted once they have been superseded for the ``keep_superseded`` retention period. If there may be
    concurrent readers, set it longer than their longest query.
    """

    def __init__(
        self, spark: SparkSession, path: str, keep_superseded: timedelta = timedelta()
    ):
        self.spark = spark
        self._root = Folder(spark, path)
        self.path = self._root.path
        self._keep_superseded = keep_superseded
        self._written_here: set[str] = set()
        self._superseded_at: dict[str, float] = {}
        self._version = 0
        self._lock = RLock()
        self._in_transaction = False
        self.refresh()

    def refresh(self) -> None:
        """Load the latest commit, discarding any uncommitted changes."""
        if not self._root.exists(_commit_path(self._version)):
            self._version = max(
                (
                    int(name.removesuffix(".json"))
                    for name in self._root.entries("commits")
                ),
                default=0,
            )
        while self._root.exists(_commit_path(self._version + 1)):
            self._version += 1
        empty_state = {"version": 0, "folders": {}, "highest_id": {}}
        self._state = (
            json.loads(self._root.read_text(_commit_path(self._version)))
            if self._version
            else empty_state
        )

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes made in the block atomically, or roll them back on error.

        Nested transactions join the outermost one. Other threads, such as concurrent streams, block until it ends.
        """
        with self._lock:
            if self._in_transaction:
                yield
                return
            self.refresh()
            initial_state = json.dumps(self._state)
            initial_folders = self._folders_in_use()
            self._in_transaction = True
            try:
                yield
                if json.dumps(self._state) != initial_state:
                    self._commit()
            except BaseException:
                self.refresh()
                raise
            finally:
                self._in_transaction = False
            if (
                orphaned_folders := initial_folders
                - self._folders_in_use()
                - self._written_here
            ):
                _LOG.info(
                    "%d more folders of earlier processes are obsolete in %s",
                    len(orphaned_folders),
                    self.path,
                )
            self._remove_own_leftovers()

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return table.name in self._state["folders"]

    def days(self, table: Table) -> set[str]:
        """Return the days that contain data."""
        return {_parse_day(folder) for folder in self._folders(table)}

    def partitions(self, table: Table, subpartitions: Collection[str]) -> set[str]:
        """Return the matching subpartitions of every day, plus the day partitions that are not subpartitioned."""
        existing = map(_parse_partition, self._folders(table))
        return {
            partition
            for partition in existing
            if partition.partition(".")[2] in ("", *subpartitions)
        }

    def read(self, table: Table, days: Days = None) -> DataFrame:
        """Read a table, optionally limited to the given days. A missing table is read as empty."""
        return self._scan(table, self._folders(table, days))

    def snapshot(self, table: Table) -> set[str]:
        """Return the table's current folders, for use with ``read_since``."""
        return set(self._folders(table))

    def read_since(
        self, table: Table, snapshot: Collection[str], days: Days = None
    ) -> DataFrame:
        """Like ``read``, but return only the rows appended or rewritten since ``snapshot`` was taken."""
        return self._scan(
            table,
            [folder for folder in self._folders(table, days) if folder not in snapshot],
        )

    def append(self, table: Table, df: DataFrame) -> set[str]:
        """Append rows, creating the table if needed, and return the partitions written."""
        new_folders = self._write(table, df)
        self._swap(table, [], new_folders)
        return {_parse_partition(folder) for folder in new_folders}

    def insert(self, table: Table, df: DataFrame) -> None:
        """Append rows with generated ids above the table's high-water mark.

        Each task assigns ids from its own range, so ids have gaps but need no shuffle, and a
        retried task cannot collide with another.
        """
        first_id = self.highest_id(table) + 1
        self.append(
            table, df.withColumn("id", F.monotonically_increasing_id() + first_id)
        )

    def highest_id(self, table: Table) -> int:
        """Return the highest id ever written to the table, with a minimum of 0."""
        return self._state["highest_id"].get(table.name, 0)

    def replace(self, table: Table, df: DataFrame, days: Days = None) -> None:
        """Overwrite the whole table, or only the given days."""
        self._swap(table, self._folders(table, days), self._write(table, df))

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the whole table in a transaction and read it back."""
        with self.transaction():
            self.replace(table, df)
        return self.read(table)

    def replace_days(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the days present in ``df`` (dynamic partition overwrite)."""
        new_folders = self._write(table, df)
        self._swap(
            table,
            self._folders(table, {_parse_day(folder) for folder in new_folders}),
            new_folders,
        )

    def drop_days(self, table: Table, days: Collection[str]) -> None:
        """Drop whole day partitions without reading them."""
        self._swap(table, self._folders(table, days), [])

    def rewrite(
        self, table: Table, condition: Column, transform: Transform, days: Days = None
    ) -> None:
        """Apply ``transform`` to only those folders that contain a row matching ``condition``.

        ``transform`` may update or drop rows, but must not add any.
        """
        if not self._folders(table, days):
            return
        files_df = (
            self.read(table, days)
            .filter(condition)
            .select("_metadata.file_path")
            .distinct()
        )
        folder_expr = F.substring_index(F.substring_index("file_path", "/", -4), "/", 3)
        if folders := files_df.agg(F.collect_set(folder_expr)).first()[0]:
            self._swap(
                table,
                folders,
                self._write(
                    table, transform(self._scan(table, folders)), may_add_ids=False
                ),
            )

    def merge(self, table: Table, df: DataFrame, combine: Transform) -> set[str]:
        """Upsert rows and return the affected partitions. No other partitions are read.

        ``combine`` reduces rows in the table's schema to one per key, and must give the same result
        when it is applied to subsets first. All rows with the same key must be in the same partition.
        """
        existing_partitions = set(map(_parse_partition, self._folders(table)))
        affected_partitions = self.append(table, combine(conform_to_schema(table, df)))
        if overlap := affected_partitions & existing_partitions:
            self.replace(table, combine(self.read(table, overlap)), overlap)
        return affected_partitions

    def consolidate(
        self,
        table: Table,
        days: Days = None,
        max_folders: int = 1,
        combine: Transform = lambda df: df,
    ) -> None:
        """Compact each partition that spans more than ``max_folders`` folders into a single folder."""
        folder_counts = Counter(map(_parse_partition, self._folders(table, days)))
        if targets := {
            partition
            for partition, count in folder_counts.items()
            if count > max_folders
        }:
            self.replace(
                dataclasses.replace(table, gather_days=True),
                combine(self.read(table, targets)),
                targets,
            )

    def obsolete_paths(self) -> list[str]:
        """List the unreferenced folders and all commit files except the latest.

        An instance deletes only data that it wrote itself, so these paths are left for external storage
        cleanup. They are safe to delete while no job is running.
        """
        with self.transaction():
            in_use = self._folders_in_use()
            writes = [
                f"{table}/{write}"
                for table in self._state["folders"]
                for write in self._root.entries(table)
            ]
            days = [
                f"{write}/{day}"
                for write in writes
                if write in in_use
                for day in self._root.entries(write)
            ]
            commits = [f"commits/{name}" for name in self._root.entries("commits")[:-1]]
        return [
            f"{self.path}/{name}"
            for name in sorted({*writes, *days, *commits} - in_use)
        ]

    def _folders(self, table: Table, days: Days = None) -> list[str]:
        folders = self._state["folders"].get(table.name, [])
        return [
            name
            for name in folders
            if days is None
            or _parse_day(name) in days
            or _parse_partition(name) in days
        ]

    def _folders_in_use(self) -> set[str]:
        day_folders = {
            folder for folders in self._state["folders"].values() for folder in folders
        }
        return day_folders | {folder.rpartition("/")[0] for folder in day_folders}

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return conform_to_schema(table, self.spark.range(0).drop("id"))
        return read_parquet(
            self.spark, table.columns, *(f"{self.path}/{name}" for name in folders)
        )

    def _write(
        self, table: Table, df: DataFrame, may_add_ids: bool = True
    ) -> list[str]:
        write_folder = f"{table.name}/{uuid4().hex}"
        df = conform_to_schema(table, df).withColumn("day", _partition_expr(table))
        if table.gather_days:
            df = df.hint("rebalance", "day")
        if tracks_ids := table.serial and may_add_ids:
            # Capture the highest id as an observed metric during the write, to avoid rereading the new files.
            observation = Observation()
            df = df.observe(observation, F.max("id").alias("highest_id"))
        df.write.partitionBy("day").parquet(f"{self.path}/{write_folder}")
        folders = [f"{write_folder}/{day}" for day in self._root.entries(write_folder)]
        self._written_here.update((write_folder, *folders))
        if tracks_ids and folders:
            self._state["highest_id"][table.name] = max(
                self.highest_id(table), observation.get["highest_id"]
            )
        return folders

    def _swap(self, table: Table, removed: list[str], added: list[str]) -> None:
        if not self._in_transaction:
            raise RuntimeError(
                "Tables can only be changed inside warehouse.transaction()."
            )
        self._state["folders"][table.name] = sorted(
            {*self._folders(table), *added} - set(removed)
        )

    def _commit(self) -> None:
        self._state["version"] += 1
        temp_path = f"commits/_{uuid4().hex}"
        self._root.write_text(temp_path, json.dumps(self._state, indent=1))
        self._root.rename(temp_path, _commit_path(self._state["version"]))
        _LOG.info("Committed version %d of %s", self._state["version"], self.path)

    def _remove_own_leftovers(self) -> None:
        now = time.monotonic()
        for folder in sorted(self._written_here - self._folders_in_use()):
            if (
                now - self._superseded_at.setdefault(folder, now)
                >= self._keep_superseded.total_seconds()
            ):
                self._root.remove(folder)
                self._written_here.remove(folder)
                del self._superseded_at[folder]
