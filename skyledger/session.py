"""Helpers for building Spark sessions and running independent actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed partitions from heavily polled cities, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and iterations repeat the same plans. These settings let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """A session whose master, sizing and ``spark.checkpoint.dir`` come from ``spark-submit``."""
    builder = SparkSession.builder.appName("skyledger")
    return builder.config(map=_SETTINGS | (settings or {})).getOrCreate()


def build_local_session(
    cores: int = 8, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for a single machine and small files."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms4g -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(local_settings | (settings or {}))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent actions concurrently, so that straggler tasks do not leave the cluster idle.

    Returns the results in input order. Exceptions are raised only after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
