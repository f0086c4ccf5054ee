"""Shared sink for streaming jobs: one warehouse commit per micro-batch.

Files may arrive hours late and must not be dropped, so there are no watermarks and Spark could never
evict state. The state store is therefore used only for bounded state of one row per gauge. State that
grows over time is stored in day-partitioned tables, and each batch reads only the affected days.

Each job's update is idempotent. This gives exactly-once semantics even though Spark replays a batch
if the job stops between the warehouse commit and the checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyledger.schemas import Table
from skyledger.sources.warehouse import Warehouse

APPENDS_PER_DAY = 24
"""Maximum number of folders in a log's day partition before it is compacted."""


def commit_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    update: Callable[[DataFrame], None],
    *logs: Table,
) -> DataStreamWriter:
    """Build a writer that applies ``update`` to each batch in a transaction and checkpoints in the warehouse.

    Choose a trigger and call ``start``. Restarting with the same name resumes from the checkpoint.
    ``logs`` are tables that every batch appends to; they are compacted periodically.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        with warehouse.transaction():
            update(batch)
            for log in logs:
                warehouse.consolidate(log, max_folders=APPENDS_PER_DAY)

    writer = stream.writeStream.outputMode("update").foreachBatch(commit)
    return writer.option("checkpointLocation", f"{warehouse.path}/progress/{name}")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
