"""File formats for tables and exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from skytill.operators.relational import source_bytes

_SMALL_TABLE_BYTES = 10 << 20


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can treat as an empty relation."""
    return (
        spark.range(1)
        .select(
            *[lit(None).cast(column.dataType).alias(column.name) for column in schema]
        )
        .limit(0)
    )


def repartition_by_day(df: DataFrame, day_column: str) -> DataFrame:
    """Repartition so that each day's rows are handled by a small number of tasks."""
    # Rebalancing produces few files per day and splits skewed days across tasks. On a small
    # table it would coalesce into a single task that writes every day's files sequentially.
    if source_bytes(df) <= _SMALL_TABLE_BYTES:
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, day_column
        )
    return df.hint("rebalance", day_column)


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and the options needed for a lossless round trip."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, schema: StructType, root: str, folders: Sequence[str]
    ) -> DataFrame:
        """Read the given partition folders under ``root`` without listing the others."""
        if not folders:
            return empty_dataframe(spark, schema)
        reader = (
            spark.read.format(self.name)
            .options(basePath=root, **self.options)
            .schema(schema)
        )
        return reader.load([f"{root}/{folder}" for folder in folders]).select(
            *schema.names
        )

    def writer(
        self, df: DataFrame, day_column: str | None, prepartitioned: bool = False
    ) -> DataFrameWriter:
        """Return a writer, partitioned by ``day_column`` if given. ``prepartitioned`` skips repartitioning by day."""
        if not day_column:
            return df.write.format(self.name).options(**self.options)
        return self.writer(
            df if prepartitioned else repartition_by_day(df, day_column), None
        ).partitionBy(day_column)


PARQUET = FileFormat("parquet")
# For tables as large as the sales table. Parquet v2 delta-encodes sorted ids and timestamps.
DENSE_PARQUET = FileFormat(
    "parquet", {"compression": "zstd", "parquet.writer.version": "v2"}
)
JSON_LINES = FileFormat(
    "json",
    {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
)
CSV_WITH_HEADER = FileFormat(
    "csv",
    {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)
