"""Read and write landing folders, where collectors deliver files for batch and streaming ingestion."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import MICROSECOND, slot_start
from skyledger.operators.columns import with_column_no_pushdown
from skyledger.schemas import RESPONSES, Columns, Table, to_ddl
from skyledger.sources.scratch import staged
from skyledger.sources.warehouse import Warehouse

CORRUPT_FILES = Table(
    "damaged_files", {"landing_file": "string", "damaged_lines": "bigint"}
)
"""Landing files skipped as corrupt. A valid copy is loaded if it is delivered under a new name."""

# Spark's default JSON timestamp format truncates to milliseconds, which would merge distinct runs.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

_LOG = logging.getLogger(__name__)


def land_responses(
    responses: DataFrame, path: str, for_streaming: bool = False
) -> None:
    """Append responses to a landing folder as JSON lines, partitioned by run date.

    A stream may pick up the files in different micro-batches, but treats each (run, city) group as complete.
    ``for_streaming`` therefore repartitions the data so that each group is written to a single file.
    """
    if for_streaming:
        responses = responses.repartition("run_ts", "city")
    output_df = responses.withColumn("run_date", F.col("run_ts").cast("date"))
    output_df.write.mode("append").partitionBy("run_date").options(
        **_JSON_OPTIONS
    ).json(path)


def _parse_json_lines(lines_df: DataFrame, columns: Columns) -> DataFrame:
    """Parse JSON lines and add ``landing_file``. Corrupt records have null fields and ``is_damaged`` set."""
    options = _JSON_OPTIONS | {"columnNameOfCorruptRecord": "damage"}
    raw_df = lines_df.filter(F.col("value").rlike(r"\S")).withColumn(
        "landing_file", F.col("_metadata.file_path")
    )
    df = with_column_no_pushdown(
        raw_df,
        "value",
        F.from_json("value", to_ddl(columns | {"damage": "string"}), options),
    )
    is_valid = F.col("value").isNotNull() & F.col("value.damage").isNull()
    fields = (F.when(is_valid, F.col("value")[name]).alias(name) for name in columns)
    return df.select(
        *fields, *raw_df.drop("value").columns, (~is_valid).alias("is_damaged")
    )


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read responses from a landing folder. Filtering on the extra ``run_date`` column prunes partitions.

    Each row includes its ``landing_file``. Corrupt records have null fields and ``is_damaged`` set.
    """
    return _parse_json_lines(
        spark.read.schema("value string, run_date date").text(path), RESPONSES
    )


@contextmanager
def intact_files(warehouse: Warehouse, landed: DataFrame) -> Iterator[DataFrame]:
    """Yield the rows from files with no corrupt records, and record the other files in ``CORRUPT_FILES``.

    A corrupt file is skipped entirely, because its valid lines may cover only part of a run. Input that was not
    parsed from JSON lines is passed through unchanged.
    """
    if "is_damaged" not in landed.columns:
        yield landed
        return
    counts_df = (
        landed.filter("is_damaged")
        .groupBy("landing_file")
        .agg(F.count("*").alias("damaged_lines"))
    )
    with warehouse.transaction(), staged(counts_df) as corrupt_files_df:
        if file_count := corrupt_files_df.count():
            _LOG.warning(
                "Set aside %d damaged landing files; see table %s",
                file_count,
                CORRUPT_FILES.name,
            )
            warehouse.merge(CORRUPT_FILES, corrupt_files_df, lambda df: df.distinct())
        yield landed.join(corrupt_files_df, "landing_file", "left_anti").drop(
            "landing_file", "is_damaged"
        )


def read_settings_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a city-keyed JSON settings file, or a folder of them, into the ``location_files`` schema."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        slot_start(
            F.unix_micros("_metadata.file_modification_time"), MICROSECOND
        ).alias("saved_at"),
        F.col("value").alias("file_json"),
    )


def stream_landed(
    spark: SparkSession,
    path: str,
    columns: Columns = RESPONSES,
    file_format: str = "json",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files from a folder and its subfolders, using the given schema.

    JSON input also gets the ``landing_file`` and ``is_damaged`` columns, as in ``read_landed``.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_format == "json":
        return _parse_json_lines(reader.text(path), columns)
    return reader.schema(to_ddl(columns)).format(file_format).load(path)
