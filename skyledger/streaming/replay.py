"""Replay historical data through a streaming job to simulate live arrival."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.session import run_concurrently
from skyledger.sources.files import Folder
from skyledger.sources.landing import stream_landed
from skyledger.sources.scratch import scratch_folder
from skyledger.streaming.sink import run_available_now


def _stage_batches(
    folder: Folder, rows: DataFrame, arrival: Column, deliveries: int
) -> DataFrame:
    """Stage the rows in batches by arrival order, and return a stream over their landing directory."""
    min_arrival, max_arrival = rows.agg(F.min(arrival), F.max(arrival)).first()
    batch_number = F.least(
        F.width_bucket(arrival, F.lit(min_arrival), F.lit(max_arrival), deliveries),
        F.lit(deliveries),
    )
    rows.withColumn("delivery", batch_number).write.partitionBy("delivery").parquet(
        f"{folder.path}/waiting"
    )
    folder.make("landed")
    return stream_landed(
        rows.sparkSession, f"{folder.path}/landed", dict(rows.dtypes), "parquet"
    )


def replay(
    sources: Sequence[tuple[DataFrame, Column]],
    job: Callable[..., DataStreamWriter],
    deliveries: int = 3,
) -> None:
    """Stream full tables through ``job``, which takes one stream per source.

    Each source is a DataFrame and a numeric column defining arrival order; rows with equal values arrive
    together. After each batch lands, the job processes it and stops, then resumes for the next. The replay
    uses its own landing directories and checkpoint, so a live job's checkpoint is unaffected.
    """
    spark = sources[0][0].sparkSession
    with scratch_folder(spark, "replay") as scratch:
        folders = [
            Folder(spark, f"{scratch}/source-{index}") for index in range(len(sources))
        ]
        staging_tasks = (
            partial(_stage_batches, folder, *source, deliveries)
            for folder, source in zip(folders, sources)
        )
        writer = job(*run_concurrently(spark, staging_tasks)).option(
            "checkpointLocation", f"{scratch}/progress"
        )
        for batch_number in range(1, deliveries + 1):
            for folder in folders:
                if folder.exists(f"waiting/delivery={batch_number}"):
                    folder.rename(
                        f"waiting/delivery={batch_number}", f"landed/{batch_number}"
                    )
            run_available_now(writer)
