"""Tests that task sizes stay bounded regardless of table size."""

import re
import shutil
from random import Random
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.catalogue import discover_jobs
from skyledger.defaults import AS_OF
from skyledger.functions.clock import HOUR
from skyledger.schemas import DAILY_FORECAST, HOURLY_FORECAST, OBSERVATIONS, RESPONSES
from skyledger.sources.dataset import Dataset
from tests.builders import (
    MIDNIGHT,
    make_arrow_table,
    forecast,
    make_met_office_body,
    assign_ids,
    make_response,
    write_dataset,
)

ROW_COUNT = 24
CITIES = [f"Alder {i:02d}" for i in range(ROW_COUNT // 2)]


@pytest.fixture
def dataset(spark, tmp_path):
    """Yield a factory that writes a dataset with 1 MB rows, with Spark configured to read the table in one task."""
    original_conf = spark.conf.getAll
    spark.conf.set("spark.sql.files.minPartitionNum", 1)

    def write_padded_dataset(table, count=ROW_COUNT, rows_per_group=1):
        as_of_hour = (AS_OF - MIDNIGHT) // HOUR
        arrow_table = make_arrow_table(
            table.content,
            assign_ids(
                forecast(as_of_hour + n / 4, as_of_hour, temperature=-1.0)
                for n in range(count)
            ),
        )
        # Pad each row with incompressible random bytes in a column that no job reads.
        padded_table = arrow_table.append_column(
            "padding", pa.array([Random(n).randbytes(2**20) for n in range(count)])
        )
        dataset_dir = write_dataset(tmp_path)
        pq.write_table(
            padded_table,
            f"{dataset_dir}/{table.name}.parquet",
            row_group_size=rows_per_group,
        )
        return dataset_dir

    yield write_padded_dataset
    for key, value in spark.conf.getAll.items():
        if key not in original_conf:
            spark.conf.unset(key)
        elif value != original_conf[key]:
            spark.conf.set(key, original_conf[key])


def get_row_counts_per_file(directory):
    return [pq.read_metadata(path).num_rows for path in directory.rglob("*.parquet")]


@pytest.mark.parametrize(("count", "fit"), [(2, "true"), (ROW_COUNT, "false")])
def test_session_conf_is_unchanged_when_table_is_small_or_task_sizing_is_disabled(
    spark, dataset, count, fit
):
    spark.conf.set("spark.skyledger.fitTasks", fit)
    original_conf = spark.conf.getAll
    assert (
        Dataset(spark, dataset(HOURLY_FORECAST, count)).hourly_forecast.count() == count
    )
    assert spark.conf.getAll == original_conf


def test_smaller_max_partition_bytes_is_preserved(spark, dataset):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2m")
    assert (
        Dataset(spark, dataset(HOURLY_FORECAST)).hourly_forecast.rdd.getNumPartitions()
        >= ROW_COUNT // 2
    )


def test_splitting_row_groups_across_tasks_does_not_drop_or_duplicate_rows(
    spark, dataset, tmp_path
):
    filename = f"{HOURLY_FORECAST.name}.parquet"
    file_specs = [(41, 25), (17, 1), (2, 2)]
    (table_dir := tmp_path / "mixed" / filename).mkdir(parents=True)
    for count, rows_per_group in file_specs:
        shutil.copy(
            f"{dataset(HOURLY_FORECAST, count, rows_per_group)}/{filename}",
            table_dir / f"{count}.parquet",
        )
    df = Dataset(spark, str(table_dir.parent)).hourly_forecast
    assert dict(df.dtypes) == HOURLY_FORECAST.content
    assert sorted(row.id for row in df.collect()) == sorted(
        n + 1 for count, _ in file_specs for n in range(count)
    )
    assert (
        max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())
        <= 9
    )


def collect_task_metrics(spark, action):
    """Run ``action`` and return the metrics of all its tasks."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tasks_by_stage = [
        status_store.taskList(stage_id, 0, 1000) for stage_id in stage_ids
    ]
    return [
        tasks.apply(n).taskMetrics().get()
        for tasks in tasks_by_stage
        for n in range(tasks.size())
    ]


def collect_full_scan_metrics(spark, action):
    """Run ``action`` and return the metrics of tasks that scan a full table of ``ROW_COUNT`` rows."""
    return [
        metrics
        for metrics in collect_task_metrics(spark, action)
        if metrics.inputMetrics().recordsRead() == ROW_COUNT
    ]


def get_max_shuffle_rows_per_task(spark, action):
    """Run ``action`` and return the largest shuffle write row count among tasks that scan all ``ROW_COUNT`` rows."""
    return max(
        metrics.shuffleWriteMetrics().recordsWritten()
        for metrics in collect_full_scan_metrics(spark, action)
    )


@pytest.fixture
def load_one_row_group(spark, dataset):
    """Return a function that runs a job on one large row group with two widely spaced copies of each city's response.

    The function returns the job's result and the number of rows shuffled or written by each task that scanned the
    row group. The task that measures the row group emits one row.
    """
    body = make_met_office_body(
        {"time": f"{AS_OF:%Y-%m-%dT%H}:00Z", "screenTemperature": 7}
    )
    arrow_table = make_arrow_table(
        RESPONSES,
        [
            make_response("hourly", "MetOffice", body, run_ts=AS_OF, city=city)
            for city in 2 * CITIES
        ],
    )
    # Pad each row with incompressible random bytes in a column that no job reads.
    padded_table = arrow_table.append_column(
        "padding", pa.array([Random(n).randbytes(2**20) for n in range(ROW_COUNT)])
    )
    dataset_dir = dataset(HOURLY_FORECAST, 0)
    pq.write_table(padded_table, f"{dataset_dir}/responses.parquet")

    def run_job(job):
        result = []
        scan_metrics = collect_full_scan_metrics(
            spark,
            lambda: result.extend(discover_jobs()[job](spark, dataset_dir).collect()),
        )
        row_counts = [
            metrics.shuffleWriteMetrics().recordsWritten()
            + metrics.outputMetrics().recordsWritten()
            for metrics in scan_metrics
        ]
        return sorted(result, key=lambda row: row.city), sorted(row_counts)

    return run_job
