"""Output paths, schemas, sort orders and headers of the seven CSV reports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.types import StructType

from skytill.schemas import BOOLEAN, DOUBLE, LONG, TEXT, schema
from skytill.sources.exports import replacing
from skytill.sources.formats import CSV_WITH_HEADER


@dataclass(frozen=True)
class CsvReport:
    """A CSV report with a header row, sorted by key with nulls last. Large reports span numbered part files."""

    folder: str
    keys: StructType
    figures: StructType
    title_case: bool = False
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> StructType:
        """The report schema: key columns followed by metric columns."""
        return schema(self.keys, self.figures)

    @property
    def headers(self) -> list[str]:
        """The column labels for the header row."""
        default_headers = {
            name: name.replace("_", " ").title() if self.title_case else name
            for name in self.columns.names
        }
        return list({**default_headers, **self.renamed}.values())

    def write(self, df: DataFrame, root: str) -> None:
        """Overwrite the report under ``root``."""
        sorted_df = df.select(*self.columns.names).orderBy(
            *[asc_nulls_last(key) for key in self.keys.names]
        )
        with replacing(df.sparkSession, root, self.folder) as path:
            sorted_df.toDF(*self.headers).write.options(**CSV_WITH_HEADER.options).csv(
                path
            )

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the stored report, using the schema's column names instead of the header labels."""
        return (
            spark.read.schema(self.columns)
            .options(**CSV_WITH_HEADER.options)
            .csv(f"{root}/{self.folder}")
        )


_PRODUCT_METRICS = schema(
    average_daily_quantity=DOUBLE,
    total_quantity=LONG,
    average_daily_sales=DOUBLE,
    total_sales=DOUBLE,
)

SALES_BY_REGION_WEATHER = CsvReport(
    "reports/sales_by_region_weather",
    schema(region=TEXT, is_rainy=BOOLEAN),
    schema(total_sales=DOUBLE, avg_sales=DOUBLE),
)
PRODUCT_SALES_BY_TEMPERATURE = CsvReport(
    "reports/product_sales_by_temperature",
    schema(category=TEXT, product_name=TEXT, temperature_range=TEXT),
    schema(total_sales=DOUBLE, total_quantity=LONG),
)
STORE_SALES_BY_SIZE_WEATHER = CsvReport(
    "reports/store_sales_by_size_weather",
    schema(store_size=TEXT, is_rainy=BOOLEAN),
    schema(total_sales=DOUBLE, number_of_days=LONG, avg_daily_sales=DOUBLE),
)
REGION_RAIN_STATS = CsvReport(
    "insights/region_rain_stats",
    schema(region=TEXT, had_rain=BOOLEAN),
    schema(average_daily_sales=DOUBLE, total_sales=DOUBLE, number_of_days=LONG),
    title_case=True,
    renamed={"number_of_days": "Number of Days"},
)
PRODUCT_TEMPERATURE_STATS = CsvReport(
    "insights/product_temperature_stats",
    schema(
        product=TEXT,
        category=TEXT,
        temperature_sensitivity=TEXT,
        temperature_range=TEXT,
    ),
    _PRODUCT_METRICS,
    title_case=True,
)
PRODUCT_RAIN_STATS = CsvReport(
    "insights/product_rain_stats",
    schema(product=TEXT, category=TEXT, rainfall_sensitivity=TEXT, is_rainy=BOOLEAN),
    _PRODUCT_METRICS,
    title_case=True,
)
SIZE_RAIN_STATS = CsvReport(
    "insights/size_rain_stats",
    schema(store_size=TEXT, is_rainy=BOOLEAN),
    schema(
        average_daily_sales=DOUBLE,
        total_sales=DOUBLE,
        store_days=LONG,
        average_daily_units=DOUBLE,
        total_units=LONG,
    ),
    title_case=True,
    renamed={"store_days": "Count"},
)
