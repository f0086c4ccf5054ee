"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import functions as F

from skyledger.catalogue import discover_jobs
from skyledger.operators.joins import broadcast_if_small, join_lookup


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan_of(spark, data_dir, configure):
    """Return a function that gets a job's physical plan, with auto-broadcast disabled to simulate large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 10_000,
        }
    )
    return lambda job_name: get_physical_plan(
        discover_jobs()[job_name](spark, data_dir)
    )


@pytest.mark.parametrize(
    ("size", "join"), [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_broadcasts_only_when_row_count_is_within_limit(spark, size, join):
    lookup_df = spark.range(1).select(
        F.explode(F.sequence(F.lit(1), F.lit(size))).alias("id")
    )
    assert join in get_physical_plan(
        spark.range(100).join(broadcast_if_small(lookup_df, max_rows=10), "id")
    )


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    df = spark.range(450_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    joined = join_lookup(df, df.groupBy("key").count(), ["key"]).filter(
        F.col("count") >= F.col("id") ** 2
    )
    assert len(joined.collect()) == 131
    assert "skew=true" in get_physical_plan(joined)
