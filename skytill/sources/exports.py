"""Export data to fixed paths for downstream consumers.

New files are written to a staging path and moved into place once complete, so a failed write leaves
the existing files intact. Replaced files are moved to a backup path, not deleted. The swap is not atomic:
the folder is missing between the two moves, and a job that stops at that point must be rerun.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytill.sources.files import Files
from skytill.sources.formats import PARQUET, FileFormat

_REPLACED_FOLDER = "_replaced"


@contextmanager
def replacing(
    spark: SparkSession, root: str, folder: str, by_partition: bool = False
) -> Iterator[str]:
    """Yield a staging path whose files replace ``folder`` under ``root`` if the block succeeds.

    With ``by_partition``, only the partitions that were written are replaced.
    """
    path_prefix = f"{root}/{_REPLACED_FOLDER}/{uuid.uuid4().hex}"
    staging_path = f"{path_prefix}-new"
    backup_path = f"{path_prefix}-old"
    target_path = f"{root}/{folder}"
    yield staging_path
    fs, partitions = Files(spark), [""]
    if by_partition and fs.exists(target_path):
        partitions = [name for name in fs.names(staging_path) if "=" in name]
    for partition in partitions:
        if fs.exists(f"{target_path}/{partition}"):
            fs.move(f"{target_path}/{partition}", f"{backup_path}/{partition}")
        fs.move(f"{staging_path}/{partition}", f"{target_path}/{partition}")


def list_replaced_folders(spark: SparkSession, root: str) -> list[str]:
    """List the backup and staging folders under ``root`` from replaced, failed and running exports."""
    return [
        f"{root}/{_REPLACED_FOLDER}/{name}"
        for name in Files(spark).names(f"{root}/{_REPLACED_FOLDER}")
    ]


@dataclass(frozen=True)
class DayPartitionedFiles:
    """Files partitioned by day, stored as ``<root>/<folder>/<day column>=<day>``."""

    spark: SparkSession
    root: str
    folder: str
    schema: StructType
    day_column: str
    file_format: FileFormat = PARQUET

    @property
    def path(self) -> str:
        """The base path of the daily partitions."""
        return f"{self.root}/{self.folder}"

    def read(self, days: Collection[dt.date] | None = None) -> DataFrame:
        """Read all partitions, or only those for the given days."""
        existing_partitions = [
            name
            for name in Files(self.spark).names(self.path)
            if name.startswith(f"{self.day_column}=")
        ]
        selected_partitions = (
            existing_partitions
            if days is None
            else {f"{self.day_column}={day}" for day in days}.intersection(
                existing_partitions
            )
        )
        return self.file_format.read(
            self.spark, self.schema, self.path, sorted(selected_partitions)
        )

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the partition for each day present in ``df``."""
        with replacing(self.spark, self.root, self.folder, by_partition=True) as path:
            self.file_format.writer(
                df.select(*self.schema.names), self.day_column
            ).save(path)
