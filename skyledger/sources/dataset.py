"""Read input tables from a warehouse, or from a folder with one ``<name>.parquet`` file or directory per table."""

from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.schemas import Columns, Table
from skyledger.session import run_concurrently
from skyledger.sources.scratch import make_scratch_path
from skyledger.sources.sizing import read_parquet, share_row_groups
from skyledger.sources.warehouse import Transform, Warehouse


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the input tables, using their declared schemas.

    If the folder is a warehouse, all of its tables are read as of the same commit, so any report can run on the
    hourly job's output. Tables missing from the warehouse fall back to Parquet files in the same folder.
    """

    spark: SparkSession
    path: str

    @cached_property
    def _committed(self) -> Warehouse:
        return Warehouse(self.spark, self.path)

    def _read(
        self, name: str, columns: Columns, split_files: Transform = lambda df: df
    ) -> DataFrame:
        if self._committed.exists(table := Table(name, columns)):
            return self._committed.read(table)
        return split_files(
            read_parquet(self.spark, columns, f"{self.path}/{name}.parquet")
        )

    @property
    def endpoints(self) -> DataFrame:
        """The base URL, credential header and wind unit for each feed and provider."""
        return self._read("endpoints", schemas.ENDPOINTS)

    @property
    def locations(self) -> DataFrame:
        """The active settings, one row per city."""
        return self._read("locations", schemas.LOCATIONS)

    @property
    def location_files(self) -> DataFrame:
        """Settings files saved since the ``locations`` snapshot."""
        return self._read("location_files", schemas.LOCATION_FILES)

    @property
    def responses(self) -> DataFrame:
        """Collector responses, one row per HTTP attempt."""
        return self._read("responses", schemas.RESPONSES, share_row_groups)

    @property
    def legacy_rows(self) -> DataFrame:
        """Rows exported as JSON from a legacy store."""
        return self._read("legacy_rows", schemas.LEGACY_ROWS)

    @property
    def gauge_readings(self) -> DataFrame:
        """Rain gauge history, one row per delivered reading."""
        return self._read("gauge_readings", schemas.GAUGE_READINGS)

    @property
    def observations(self) -> DataFrame:
        """The stored observations."""
        return self.stored(schemas.OBSERVATIONS)

    @property
    def hourly_forecast(self) -> DataFrame:
        """The stored hourly forecasts."""
        return self.stored(schemas.HOURLY_FORECAST)

    @property
    def daily_forecast(self) -> DataFrame:
        """The stored daily forecasts."""
        return self.stored(schemas.DAILY_FORECAST)

    def stored(self, table: Table) -> DataFrame:
        """Read one of the three weather tables from the dataset."""
        return self._read(table.name, table.content, share_row_groups)

    def weather_tables(
        self, warehouse: Warehouse | None = None
    ) -> dict[Table, DataFrame]:
        """Read all three weather tables, preferring the version in ``warehouse`` where one exists."""
        return {
            table: (
                warehouse.read(table)
                if warehouse and warehouse.exists(table)
                else self.stored(table)
            )
            for table in schemas.WEATHER_TABLES
        }

    def warehouse(self, path: str | None, *seed_tables: Table) -> Warehouse:
        """Open a warehouse and seed it with any of the given weather tables that it is missing.

        If no path is given, a new warehouse is created in the shared checkpoint directory.
        """
        warehouse = Warehouse(
            self.spark, path or make_scratch_path(self.spark, "warehouse")
        )
        with warehouse.transaction():
            missing_tables = [
                table for table in seed_tables if not warehouse.exists(table)
            ]
            run_concurrently(
                self.spark,
                (partial(self._copy, warehouse, table) for table in missing_tables),
            )
        return warehouse

    def _copy(self, warehouse: Warehouse, table: Table) -> None:
        df = self.stored(table)
        if table is schemas.DAILY_FORECAST:
            # Only subpartition the dates that a future nightly overwrite can still affect.
            (latest,) = df.selectExpr("date(max(forecast_taken))").first()
            table = replace(
                table,
                part=(
                    f"if(valid_date >= date '{latest}' - 1, valid_date, null)"
                    if latest
                    else None
                ),
            )
        # Skip the rebalance shuffle: in a bulk copy, each task has enough rows per day to avoid small files.
        warehouse.append(replace(table, gather_days=False), df)
