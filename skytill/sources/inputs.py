"""Read the retail chain's raw inputs from a single folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from skytill import schemas
from skytill.operators.dimensions import DEFAULT_SENSITIVITIES
from skytill.sources.csv_files import (
    INVOICES_CSV,
    PRODUCTS_CSV,
    STORES_CSV,
    CsvLayout,
    read_csv,
)
from skytill.sources.drop_folder import read_drop_folder
from skytill.sources.files import Files
from skytill.sources.formats import empty_dataframe


class MissingTablesError(ValueError):
    """Raised when a job's input tables are missing or incomplete."""

    def __init__(self, names: list[str], folder: str):
        super().__init__(
            f"Missing or unfinished tables in {folder}: {', '.join(names)}"
        )
        self.names = names


class RawInputs:
    """Reads ``<name>.parquet``, a file or a folder of files, with its declared schema.

    Stores, products and invoice lines may instead be CSV with a header row at ``<name>.csv``, and
    landed files may be individual files under ``landed_files/``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.drop_folder = f"{self.folder}/landed_files"
        self._files = Files(spark)

    def has(self, name: str) -> bool:
        """Return whether the named input exists as Parquet or CSV."""
        return any(
            self._files.exists(f"{self.folder}/{name}.{suffix}")
            for suffix in ("parquet", "csv")
        )

    def require(self, *names: str) -> None:
        """Check that the inputs exist, raising one ``MissingTablesError`` that lists all missing ones."""
        if missing := [name for name in names if not self.has(name)]:
            raise MissingTablesError(missing, self.folder)

    @cached_property
    def locations(self) -> DataFrame:
        """The cities for which weather data is collected."""
        return self._parquet("locations", schemas.LOCATIONS)

    @cached_property
    def raw_stores(self) -> DataFrame:
        """Raw store records."""
        return self._parquet_or_csv("raw_stores", STORES_CSV)

    @cached_property
    def raw_products(self) -> DataFrame:
        """Raw product records. The sensitivity columns are optional."""
        if self._is_csv("raw_products"):
            return read_csv(
                self.spark,
                f"{self.folder}/raw_products.csv",
                PRODUCTS_CSV,
                DEFAULT_SENSITIVITIES,
            )
        source_columns = self.spark.read.parquet(
            f"{self.folder}/raw_products.parquet"
        ).columns
        missing_columns = [
            name for name in schemas.SENSITIVITIES if name not in source_columns
        ]
        return self._parquet("raw_products", schemas.RAW_PRODUCTS).drop(
            *missing_columns
        )

    @cached_property
    def invoice_lines(self) -> DataFrame:
        """Line items from all invoices."""
        return self._parquet_or_csv("invoice_lines", INVOICES_CSV)

    @cached_property
    def weather_records(self) -> DataFrame:
        """Records from all versions of the daily weather files."""
        return self._parquet("weather_records", schemas.WEATHER_RECORDS)

    @cached_property
    def weather_responses(self) -> DataFrame:
        """Raw API responses for each city's daily weather."""
        return self._parquet("weather_responses", schemas.WEATHER_RESPONSES)

    @cached_property
    def alert_responses(self) -> DataFrame:
        """Raw API responses for each state's active alerts."""
        return self._parquet("alert_responses", schemas.ALERT_RESPONSES)

    @cached_property
    def point_responses(self) -> DataFrame:
        """Raw API responses that resolve coordinates to forecast URLs."""
        return self._parquet("point_responses", schemas.POINT_RESPONSES)

    @cached_property
    def forecast_responses(self) -> DataFrame:
        """Raw API responses from forecast URLs."""
        return self._parquet("forecast_responses", schemas.FORECAST_RESPONSES)

    @cached_property
    def store_periods(self) -> DataFrame:
        """The periods when each store was open; empty if this input is not provided."""
        if not self.has("store_periods"):
            return empty_dataframe(self.spark, schemas.STORE_PERIODS)
        return self._parquet("store_periods", schemas.STORE_PERIODS)

    def landed_files(self, subfolder: str) -> DataFrame:
        """Read the files in a subfolder of the drop folder, such as ``invoices`` or ``weather/2024-07-01``."""
        if not self.has("landed_files"):
            return read_drop_folder(self.spark, self.drop_folder, subfolder)
        return self._parquet("landed_files", schemas.LANDED_FILES).filter(
            col("file_path").startswith(f"{subfolder}/")
        )

    def _is_csv(self, name: str) -> bool:
        return self.has(name) and not self._files.exists(
            f"{self.folder}/{name}.parquet"
        )

    def _parquet_or_csv(self, name: str, layout: CsvLayout) -> DataFrame:
        if self._is_csv(name):
            return read_csv(self.spark, f"{self.folder}/{name}.csv", layout)
        return self._parquet(name, layout.schema)

    def _parquet(self, name: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder}/{name}.parquet")
            .select(*schema.names)
        )
