"""The warehouse output directory: tables, quarantined rows and reports written by the jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skytill import schemas
from skytill.session import scratch_folder
from skytill.sources.exports import (
    DayPartitionedFiles,
    list_replaced_folders,
    replacing,
)
from skytill.sources.formats import DENSE_PARQUET, CSV_WITH_HEADER, JSON_LINES
from skytill.sources.inputs import MissingTablesError
from skytill.sources.tables import Table

CORE_TABLES = ("stores", "products", "transactions", "weather", "sales_fact")


class Warehouse:
    """Catalog of the datasets under a root directory. Jobs overwrite only these subdirectories, never the root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    @cached_property
    def stores(self) -> Table:
        """One validated row per store."""
        return Table(self.spark, f"{self.root}/tables/stores", schemas.STORES)

    @cached_property
    def products(self) -> Table:
        """One validated row per product."""
        return Table(self.spark, f"{self.root}/tables/products", schemas.PRODUCTS)

    @cached_property
    def transactions(self) -> Table:
        """One row per invoice and product. ``sold_at`` is retained to resolve conflicts with later lines."""
        return Table(
            self.spark,
            f"{self.root}/tables/transactions",
            schemas.TIMED_TRANSACTIONS,
            "date",
            DENSE_PARQUET,
        )

    @cached_property
    def weather(self) -> Table:
        """One validated row per date and city."""
        return Table(self.spark, f"{self.root}/tables/weather", schemas.WEATHER, "date")

    @cached_property
    def sales_fact(self) -> Table:
        """Sales per date, store and product with that day's weather."""
        return Table(
            self.spark,
            f"{self.root}/tables/sales_fact",
            schemas.SALES_FACT,
            "date",
            DENSE_PARQUET,
        )

    @cached_property
    def fact_by_store(self) -> Table:
        """The fact table aggregated by store and date, as of the last insights run."""
        return Table(
            self.spark, f"{self.root}/insights/fact_by_store", schemas.STORE_DAYS
        )

    @cached_property
    def fact_by_product(self) -> Table:
        """The fact table aggregated by product and date, as of the last insights run."""
        return Table(
            self.spark,
            f"{self.root}/insights/fact_by_product",
            schemas.PRODUCT_DAYS,
            None,
            DENSE_PARQUET,
        )

    @cached_property
    def store_days(self) -> Table:
        """Sales per store and date, maintained by a streaming query."""
        return Table(
            self.spark, f"{self.root}/tables/store_days", schemas.STORE_DAYS, "date"
        )

    @cached_property
    def store_hours(self) -> Table:
        """Revenue per store and hour, maintained by a streaming query."""
        return Table(
            self.spark, f"{self.root}/tables/store_hours", schemas.STORE_HOURS, "date"
        )

    @cached_property
    def customer_sketches(self) -> Table:
        """Mergeable customer sketches per date, region and rain flag."""
        return Table(
            self.spark,
            f"{self.root}/tables/customer_sketches",
            schemas.CUSTOMER_SKETCHES,
            "date",
        )

    @cached_property
    def alert_snapshots(self) -> Table:
        """The alerts listed in each API response."""
        return Table(
            self.spark,
            f"{self.root}/tables/alert_snapshots",
            schemas.ALERT_SNAPSHOTS,
            "date",
        )

    @cached_property
    def snapshot_days(self) -> Table:
        """An index of alert snapshot dates per state, so that streams can avoid scanning the snapshots."""
        return Table(
            self.spark, f"{self.root}/tables/snapshot_days", schemas.SNAPSHOT_DAYS
        )

    @cached_property
    def alert_changes(self) -> Table:
        """The change log of new, updated and ended alerts."""
        return Table(
            self.spark,
            f"{self.root}/tables/alert_changes",
            schemas.ALERT_CHANGES,
            "date",
        )

    @cached_property
    def collected_weather(self) -> Table:
        """The collector's JSON Lines records, one per city, partitioned by date."""
        return Table(
            self.spark,
            f"{self.root}/weather/records",
            schemas.COLLECTED_WEATHER,
            "file_date",
            JSON_LINES,
        )

    @cached_property
    def daily_weather_files(self) -> DayPartitionedFiles:
        """The combined weather CSV for each day."""
        return DayPartitionedFiles(
            self.spark,
            self.root,
            "weather/daily",
            schemas.DAILY_WEATHER_FILES,
            "file_date",
            CSV_WITH_HEADER,
        )

    @cached_property
    def weather_attempts(self) -> Table:
        """The status and body of every attempt in the latest fetch of each day's weather."""
        return Table(
            self.spark,
            f"{self.root}/weather/attempts",
            schemas.WEATHER_ATTEMPTS,
            "request_date",
        )

    @cached_property
    def weather_versions(self) -> Table:
        """Unvalidated rows from the latest file version that a stream has ingested for each day."""
        return Table(
            self.spark,
            f"{self.root}/weather/versions",
            schemas.WEATHER_RECORDS,
            "file_date",
        )

    @cached_property
    def refused_weather(self) -> Table:
        """Rejected rows from each day's weather file, overwritten when the day is reloaded."""
        return Table(
            self.spark,
            f"{self.root}/quarantine/weather",
            schemas.REFUSED_WEATHER,
            "date",
        )

    @cached_property
    def unreadable_weather_files(self) -> Table:
        """Malformed per-city JSON files for each day, overwritten when the day's files are combined."""
        return Table(
            self.spark,
            f"{self.root}/quarantine/weather_files",
            schemas.UNREADABLE_FILES,
            "file_date",
        )

    def tables(self) -> list[Table]:
        """List all tables, including those not yet loaded."""
        datasets = [
            getattr(self, name)
            for name, member in vars(Warehouse).items()
            if isinstance(member, cached_property)
        ]
        return [dataset for dataset in datasets if isinstance(dataset, Table)]

    def unused_folders(self) -> list[str]:
        """List directories from superseded, failed or in-progress writes that no table or export references."""
        table_folders = [
            folder for table in self.tables() for folder in table.unused_folders()
        ]
        return table_folders + list_replaced_folders(self.spark, self.root)

    def quarantine(
        self, name: str, rejected_df: DataFrame, delivery: str = "latest"
    ) -> None:
        """Quarantine rejected rows, overwriting any earlier output for the same delivery."""
        with replacing(self.spark, self.root, f"quarantine/{name}/{delivery}") as path:
            rejected_df.write.parquet(path)

    def quarantined(self, name: str) -> DataFrame:
        """Read the rows quarantined under ``name`` across all deliveries."""
        return self.spark.read.parquet(
            f"{self.root}/quarantine/{name}", recursiveFileLookup=True, mergeSchema=True
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, alongside the tables it writes."""
        return f"{self.root}/_streams/{stream_name}"

    def require(self, *names: str) -> None:
        """Check that the named tables are loaded, raising a single error that lists any missing ones."""
        if missing := [name for name in names if not getattr(self, name).exists()]:
            raise MissingTablesError(missing, self.root)

    def register_views(self) -> None:
        """Register the current versions of the five core tables as temp views. All must be loaded."""
        self.require(*CORE_TABLES)
        for name in CORE_TABLES:
            getattr(self, name).read().createOrReplaceTempView(name)
