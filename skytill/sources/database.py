"""JDBC access to a relational database from the executors."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from skytill.session import is_local_mode

URL_SETTING = "spark.skytill.jdbc.url"


@dataclass(frozen=True)
class Database:
    """A JDBC URL, additional Spark JDBC options such as credentials, and a connection limit."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def for_session(cls, spark: SparkSession) -> Database:
        """Return the database configured by ``spark.skytill.jdbc.url``.

        If it is unset, a local session falls back to the in-memory Derby database bundled with Spark.
        That database is only visible within its own process, so a cluster must configure an external one.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(url)
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach."
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls("jdbc:derby:memory:skytill;create=true")

    def replace(self, table: str, rows: DataFrame) -> None:
        """Create or truncate the table and insert ``rows``, using one transaction per task."""
        options = {
            "truncate": "true",
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.options,
        }
        rows.repartition(self.connections).write.jdbc(
            self.url, table, mode="overwrite", properties=options
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a small table, or a parenthesised subquery with an alias, over a single connection."""
        return spark.read.jdbc(self.url, table, properties=dict(self.options))

    def quoted(self, spark: SparkSession, *columns: str) -> list[str]:
        """Quote column names using Spark's JDBC dialect for this database."""
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return [dialect.quoteIdentifier(name) for name in columns]
