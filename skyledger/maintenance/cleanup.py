"""Deduplicate rows and repair city names in the weather tables."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import broadcast_if_small
from skyledger.schemas import Table
from skyledger.session import run_concurrently
from skyledger.sources.scratch import materialise, staged
from skyledger.sources.warehouse import Warehouse


def deduplicate_rows(table: Table, df: DataFrame) -> DataFrame:
    """Deduplicate on all value columns, keeping the row with the lowest id and counting its ``copies``.

    Repartitioning co-locates the hours of a day, or the days of a daily vintage. This compresses far better
    than hash partitioning on all value columns, both in the shuffle and in the output files.
    """
    partition_cols = [
        name for name in ("city", "model", "forecast_taken") if name in table.values
    ]
    if "valid_time" in table.values:
        partition_cols.append("valid_date")
    lineage_aggs = [
        F.min_by(name, "id").alias(name) for name in table.lineage if name in df.columns
    ]
    grouped = df.repartition(*(partition_cols or table.values)).groupBy(*table.values)
    return grouped.agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), *lineage_aggs
    )


def compact_tables(
    warehouse: Warehouse, dfs_by_table: Mapping[Table, DataFrame]
) -> DataFrame:
    """Overwrite each table with its deduplicated rows, ignoring ids when comparing them.

    Returns every retained row with its number of ``copies``. Inputs may be read from the same warehouse.
    """

    def compact_table(table: Table, df: DataFrame) -> DataFrame:
        annotated_table = table.annotated(copies="bigint")
        warehouse.replace(annotated_table, deduplicate_rows(table, df))
        return warehouse.read(annotated_table).select(
            F.lit(table.name).alias("table_name"), "id", "city", "copies"
        )

    with warehouse.transaction():
        reports = run_concurrently(
            warehouse.spark,
            (partial(compact_table, *item) for item in dfs_by_table.items()),
        )
    return reduce(DataFrame.unionByName, reports)


def match_city_names(names: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``new_city`` and the match ``outcome`` (exact, repaired, ambiguous or unknown) for each ``city``.

    A name is repaired if it matches exactly one configured city, ignoring case and surrounding spaces.
    """
    normalised_city = F.lower(F.trim("city")).alias("folded")
    configured = locations.select("city", F.lit(True).alias("is_configured"))
    candidates = locations.groupBy(normalised_city).agg(
        F.count("*").alias("matches"), F.min("city").alias("match")
    )
    outcome = (
        F.when(F.col("is_configured"), "exact")
        .when(F.col("matches") == 1, "repaired")
        .when(F.col("matches") > 1, "ambiguous")
        .otherwise("unknown")
    )
    new_city = F.when(outcome == "repaired", F.col("match")).otherwise(F.col("city"))
    return (
        names.join(configured, "city", "left")
        .select("*", normalised_city)
        .join(candidates, "folded", "left")
        .select(*names.columns, new_city.alias("new_city"), outcome.alias("outcome"))
    )


def repair_city_names(
    warehouse: Warehouse, dfs_by_table: Mapping[Table, DataFrame], locations: DataFrame
) -> DataFrame:
    """Overwrite each table, replacing legacy city spellings with the configured names.

    Returns the match outcome per table and name. Only distinct names are matched, and only the
    repaired ones are joined back. Inputs may be read from the same warehouse.
    """
    city_dfs = (
        df.select(F.lit(table.name), "city") for table, df in dfs_by_table.items()
    )
    grouped = (
        reduce(DataFrame.union, city_dfs)
        .toDF("table_name", "city")
        .groupBy("table_name", "city")
    )
    report = materialise(
        match_city_names(grouped.agg(F.count("*").alias("row_count")), locations)
    )
    repaired = (
        report.filter(F.col("outcome") == "repaired")
        .select("city", "new_city")
        .distinct()
    )

    def rename_cities(table: Table, df: DataFrame) -> None:
        joined = df.join(broadcast_if_small(city_mapping), "city", "left")
        warehouse.replace(
            table, joined.withColumn("city", F.coalesce("new_city", "city"))
        )

    with warehouse.transaction(), staged(repaired) as city_mapping:
        run_concurrently(
            warehouse.spark,
            (partial(rename_cities, *item) for item in dfs_by_table.items()),
        )
    return report.select("table_name", "city", "new_city", "outcome", "row_count")
