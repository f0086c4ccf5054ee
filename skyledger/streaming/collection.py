"""Streaming version of the hourly job, reading from a landing folder."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyledger.collection.hourly import run_collection
from skyledger.sources.landing import intact_files
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.sink import commit_each_batch


def collection_writer(
    responses: DataFrame,
    warehouse: Warehouse,
    locations: DataFrame,
    clock: Callable[[], datetime],
    overwrite_rain: bool = True,
) -> DataStreamWriter:
    """Build a writer that applies ``run_collection`` to each micro-batch, as of the time returned by ``clock``.

    Each file must contain complete (run, city) groups. Groups may arrive out of order, late or more than once.
    Files with corrupt records are recorded and skipped; the rest are loaded.
    """

    def process_batch(batch_df: DataFrame) -> None:
        with intact_files(warehouse, batch_df) as valid_df:
            run_collection(warehouse, valid_df, locations, clock(), overwrite_rain)

    return commit_each_batch(responses, warehouse, "collection", process_batch)
