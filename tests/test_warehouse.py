"""Tests for table storage: atomic commits, ID generation, selective rewrites and cleanup."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from skyledger.operators.components import connected_components
from skyledger.schemas import DAILY_FORECAST, OBSERVATIONS, Table
from skyledger.sources.scratch import materialise, get_checkpoint_dir, staged
from skyledger.sources.warehouse import NULL_PARTITION, Warehouse
from tests.builders import at, forecast, make_df, observed, stored
from tests.comparison import assert_rows

COUNTS_TABLE = Table(
    "counts", {"name": "string", "at": "timestamp_ntz", "total": "bigint"}, day="at"
)


def counts(spark, *rows):
    return make_df(spark, COUNTS_TABLE.columns, rows)


def list_data_files(warehouse):
    return set(Path(warehouse.path).rglob("*.parquet"))


def test_missing_table_reads_as_empty_and_is_created_by_empty_append(spark, warehouse):
    assert warehouse.read(COUNTS_TABLE).dtypes == list(COUNTS_TABLE.columns.items())
    assert not warehouse.exists(OBSERVATIONS)
    with warehouse.transaction():
        warehouse.insert(OBSERVATIONS, stored(spark, OBSERVATIONS))
    assert Warehouse(spark, warehouse.path).exists(OBSERVATIONS)
    assert warehouse.read(OBSERVATIONS).isEmpty()


def test_publish_conforms_to_schema_by_name_and_partitions_by_day(spark, warehouse):
    df = make_df(
        spark,
        {"extra": "int", "total": "int", "at": "timestamp_ntz"},
        [(0, 1, at(0)), (0, 2, None)],
    )
    assert_rows(
        warehouse.publish(COUNTS_TABLE, df), [(None, at(0), 1), (None, None, 2)]
    )
    assert warehouse.days(COUNTS_TABLE) == {"2024-07-01", NULL_PARTITION}
    assert_rows(warehouse.read(COUNTS_TABLE, {NULL_PARTITION}), [(None, None, 2)])


def test_uncommitted_changes_are_isolated_and_rolled_back_on_failure(spark, warehouse):
    original_rows = [("a", at(0), 1)]
    warehouse.publish(COUNTS_TABLE, counts(spark, *original_rows))
    with pytest.raises(InterruptedError), warehouse.transaction():
        warehouse.replace(COUNTS_TABLE, counts(spark, ("b", at(0), 2)))
        assert_rows(Warehouse(spark, warehouse.path).read(COUNTS_TABLE), original_rows)
        raise InterruptedError
    assert_rows(warehouse.read(COUNTS_TABLE), original_rows)


def test_writes_require_transaction(warehouse):
    with pytest.raises(RuntimeError, match="transaction"):
        warehouse.drop_days(COUNTS_TABLE, ["2024-07-01"])


def test_concurrent_write_conflict_fails_later_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction():
        warehouse.append(COUNTS_TABLE, counts(spark, ("slow", at(0), 1)))
        Warehouse(spark, warehouse.path).publish(
            COUNTS_TABLE, counts(spark, ("fast", at(0), 1))
        )
    assert_rows(warehouse.read(COUNTS_TABLE).select("name"), [("fast",)])


def test_new_ids_are_unique_and_never_reused(spark, warehouse):
    warehouse.publish(OBSERVATIONS, stored(spark, OBSERVATIONS, observed(0, id=900)))
    warehouse.publish(OBSERVATIONS, stored(spark, OBSERVATIONS))
    for _ in range(2):
        reopened = Warehouse(spark, warehouse.path)
        with reopened.transaction():
            reopened.insert(
                OBSERVATIONS,
                stored(spark, OBSERVATIONS, *[observed(0)] * 20).repartition(3),
            )
    ids = {row.id for row in reopened.read(OBSERVATIONS).collect()}
    assert len(ids) == 40 and min(ids) > 900


@pytest.mark.parametrize(
    "table", [OBSERVATIONS, DAILY_FORECAST], ids=lambda table: table.name
)
def test_highest_id_is_tracked_without_reading_new_files(
    spark, warehouse, monkeypatch, table
):
    monkeypatch.delattr(DataFrameReader, "parquet")
    edge_case_rows = [
        forecast(0, 0, id=7),
        forecast(0, 0, id=7),
        forecast(48, 24, id=None),
        {"id": 41},
    ]
    batches = [
        ([], 0),
        ([forecast(0, 0, id=-3)], 0),
        (edge_case_rows, 41),
        ([forecast(0, 0, id=8)], 41),
        ([], 41),
    ]
    for rows, expected_highest_id in batches:
        with warehouse.transaction():
            warehouse.append(table, stored(spark, table, *rows).repartition(3))
        assert Warehouse(spark, warehouse.path).highest_id(table) == expected_highest_id


def test_write_task_retry_does_not_drop_or_duplicate_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    df = spark.range(0, 60_000, numPartitions=3).select(
        F.col("id").cast("double").alias("temperature")
    )
    with warehouse.transaction():
        warehouse.insert(OBSERVATIONS, df.mapInArrow(fail_first_attempt, df.schema))
    counts_df = warehouse.read(OBSERVATIONS).agg(
        F.count("*"), F.count_distinct("id"), F.count_distinct("temperature")
    )
    assert_rows(counts_df, [(60_000,) * 3])
    assert_rows(
        warehouse.read(OBSERVATIONS).agg(F.max("id")),
        [(warehouse.highest_id(OBSERVATIONS),)],
    )


def test_rewrite_replaces_only_batches_with_matching_rows(spark, warehouse):
    warehouse.publish(COUNTS_TABLE, counts(spark, ("kept", at(0), 1)))
    unaffected_files = list_data_files(warehouse)
    with warehouse.transaction():
        warehouse.append(
            COUNTS_TABLE, counts(spark, ("gone", at(1), 2), ("beside", at(2), 3))
        )
        delete_condition = F.col("name") == "gone"
        warehouse.rewrite(
            COUNTS_TABLE, delete_condition, lambda df: df.filter(~delete_condition)
        )
    assert unaffected_files < list_data_files(warehouse)
    assert_rows(warehouse.read(COUNTS_TABLE).select("name"), [("kept",), ("beside",)])


def test_merge_combines_rows_within_affected_partitions(spark, warehouse):
    def sum_totals(df):
        return df.groupBy("name", "at").agg(F.sum("total").alias("total"))

    warehouse.publish(COUNTS_TABLE, counts(spark, ("a", at(0), 1), ("a", at(24), 2)))
    first_day_files = {
        path for path in list_data_files(warehouse) if "2024-07-01" in str(path)
    }
    with warehouse.transaction():
        affected_partitions = warehouse.merge(
            COUNTS_TABLE,
            counts(spark, ("a", at(24), 5), *[("a", at(48), 4)] * 2),
            sum_totals,
        )
    assert affected_partitions == {
        "2024-07-02",
        "2024-07-03",
    } and first_day_files < list_data_files(warehouse)
    assert_rows(
        warehouse.read(COUNTS_TABLE),
        [("a", at(0), 1), ("a", at(24), 7), ("a", at(48), 8)],
    )


def test_only_partitions_exceeding_max_folders_are_compacted(spark, warehouse):
    with warehouse.transaction():
        for hours in ([0, 24], [1, 25], [2]):
            warehouse.append(
                COUNTS_TABLE, counts(spark, *(("a", at(hour), hour) for hour in hours))
            )
        warehouse.consolidate(COUNTS_TABLE, max_folders=2)
    assert sorted(path.parent.name[-2:] for path in list_data_files(warehouse)) == [
        "01",
        "02",
        "02",
    ]
    assert_rows(
        warehouse.read(COUNTS_TABLE).select("total"), [(0,), (1,), (2,), (24,), (25,)]
    )


def test_writer_deletes_only_its_own_superseded_directories(spark, warehouse):
    Warehouse(spark, warehouse.path).publish(
        COUNTS_TABLE, counts(spark, ("earlier process", at(0), 1))
    )
    (other_writer_dir,) = {str(path.parents[1]) for path in list_data_files(warehouse)}
    warehouse.publish(COUNTS_TABLE, counts(spark, ("superseded", at(0), 2)))
    warehouse.publish(COUNTS_TABLE, counts(spark, ("current", at(0), 3)))
    on_disk_df = spark.read.parquet(*map(str, list_data_files(warehouse)))
    assert_rows(on_disk_df.select("name"), [("earlier process",), ("current",)])
    *old_commits, _ = sorted(map(str, Path(warehouse.path, "commits").glob("*.json")))
    assert warehouse.obsolete_paths() == [*old_commits, other_writer_dir]


def test_superseded_directories_remain_readable_until_retention_expires(
    spark, tmp_path, monkeypatch
):
    fake_clock = SimpleNamespace(monotonic=lambda: 0)
    monkeypatch.setattr("skyledger.sources.warehouse.time", fake_clock)
    warehouse = Warehouse(spark, str(tmp_path), keep_superseded=timedelta(hours=1))
    old_snapshot_df = warehouse.publish(COUNTS_TABLE, counts(spark, ("old", at(0), 1)))
    warehouse.publish(COUNTS_TABLE, counts(spark, ("new", at(0), 2)))
    assert_rows(old_snapshot_df.select("name"), [("old",)])
    fake_clock.monotonic = lambda: 3_600
    warehouse.publish(COUNTS_TABLE, counts(spark, ("newest", at(0), 3)))
    assert_rows(
        spark.read.parquet(*map(str, list_data_files(warehouse))).select("name"),
        [("new",), ("newest",)],
    )


def test_connected_components_cleans_up_intermediate_checkpoints(spark):
    existing_paths = set(Path(get_checkpoint_dir(spark)).iterdir())
    connected_components(spark.range(9).selectExpr("id", "id + 1"), chunk_size=1)
    assert len(set(Path(get_checkpoint_dir(spark)).iterdir()) - existing_paths) == 1


def test_intermediate_tables_are_written_to_configured_checkpoint_dir(spark):
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert all(
        get_checkpoint_dir(spark) in file_uri
        for file_uri in materialise(spark.range(3)).inputFiles()
    )
    with staged(spark.range(3)) as staged_df:
        path = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert path.exists()
    assert not path.parent.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master.example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_checkpoint_dir_raises(master):
    fake_sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=fake_sc))
