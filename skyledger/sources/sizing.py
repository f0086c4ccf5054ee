"""Read Parquet tables with bounded task sizes, regardless of table size.

Weather rows take a few bytes each in Parquet and over a hundred in memory. Spark sizes its tasks by compressed
bytes, so by default one task would sort or group tens of millions of rows and spill most of them to disk.
"""

from functools import reduce
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schemas import Columns, to_ddl
from skyledger.session import get_shuffle_partitions

AUTO_TUNE_TASKS_KEY = "spark.skyledger.fitTasks"
"""Set this to ``false`` to disable automatic task size tuning for a session."""

_MB = 2**20
_SPLIT_BYTES = 8 * _MB
_UPPER_LIMITS = {
    "spark.sql.files.maxPartitionBytes": _SPLIT_BYTES,
    # Keep Spark's default ratio to the split size, so that small files are still packed into one task.
    "spark.sql.files.openCostInBytes": _SPLIT_BYTES // 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * _MB,
}
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_TABLE_BYTES_PER_PARTITION = 4 * _MB
_MAX_PARTITIONS = 20_000
_KEYS_PER_TASK = 100_000

_SETTINGS_LOCK = Lock()


def _estimate_table_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def _is_tuning_enabled(spark: SparkSession) -> bool:
    return spark.conf.get(AUTO_TUNE_TASKS_KEY, "true").lower() != "false"


def _needs_tuning(rows: DataFrame) -> bool:
    return _estimate_table_bytes(rows) > _SPLIT_BYTES and _is_tuning_enabled(
        rows.sparkSession
    )


def _tune_task_sizes(spark: SparkSession, table_bytes: int) -> None:
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    num_partitions = min(table_bytes // _TABLE_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    with _SETTINGS_LOCK:
        for key, limit in _UPPER_LIMITS.items():
            if parse_bytes(spark.conf.get(key)) > limit:
                spark.conf.set(key, limit)
        if num_partitions > int(
            spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
            or get_shuffle_partitions(spark)
        ):
            spark.conf.set(_INITIAL_PARTITIONS_KEY, num_partitions)


def read_parquet(spark: SparkSession, columns: Columns, *paths: str) -> DataFrame:
    """Read Parquet files or folders, targeting about a million rows per task.

    Spark reads task sizes only from the session config, at execution time. Reading a table larger than one split
    therefore lowers the task size for the rest of the session. Settings that are already lower are preserved.
    """
    rows = spark.read.schema(to_ddl(columns)).parquet(*paths)
    if _needs_tuning(rows):
        _tune_task_sizes(spark, _estimate_table_bytes(rows))
    return rows


def _measure_largest_split(rows: DataFrame) -> tuple[int, float]:
    """Return the maximum row count and estimated bytes per file split, without reading any data columns."""
    split_counts_df = rows.groupBy(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_block_start"
    ).count()
    file_stats_df = split_counts_df.groupBy("file_path").agg(
        F.max("count").alias("rows"),
        (F.max("count") / F.sum("count") * F.max("file_size")).alias("bytes"),
    )
    return file_stats_df.agg(
        F.zeroifnull(F.max("rows")), F.zeroifnull(F.max("bytes"))
    ).first()


def share_row_groups(rows: DataFrame) -> DataFrame:
    """Distribute oversized row groups in a ``read_parquet`` result across tasks, one per split spanned.

    Spark assigns a whole row group to one task regardless of split size, and writes 128 MB row groups by default.
    Here each task scans the row group and filters it to a range of row indexes. Repartitioning would not help,
    because a task that writes a wide shuffle also buffers its rows in memory.
    """
    if not _needs_tuning(rows):
        return rows
    in_large_file = F.col("_metadata.file_size") >= 2 * _SPLIT_BYTES
    max_rows, max_bytes = _measure_largest_split(rows.filter(in_large_file))
    num_tasks = int(max_bytes // _SPLIT_BYTES)
    if num_tasks < 2:
        return rows
    task_index = (
        F.expr(f"_metadata.row_index div {ceil(max_rows / num_tasks)}") % num_tasks
    )
    slices = (
        rows.filter(in_large_file & (task_index == index)) for index in range(num_tasks)
    )
    return reduce(DataFrame.union, slices, rows.filter(~in_large_file))


def repartition_keys_if_needed(keys_df: DataFrame) -> DataFrame:
    """Repartition materialised keys based on their total count if any partition is too large.

    One split can hold over a million key-only rows. Shuffling these narrow rows takes far less memory per task than
    grouping them with wider rows.
    """
    if not _is_tuning_enabled(keys_df.sparkSession):
        return keys_df
    partition_counts_df = keys_df.groupBy(F.spark_partition_id()).count()
    max_keys, total = partition_counts_df.agg(
        F.zeroifnull(F.max("count")), F.sum("count")
    ).first()
    return (
        keys_df.repartition(ceil(total / _KEYS_PER_TASK), *keys_df.columns)
        if max_keys > _KEYS_PER_TASK
        else keys_df
    )
