"""File-based tables with atomic, versioned commits."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit
from pyspark.sql.types import StructType

from skytill import schemas
from skytill.functions.days import collect_distinct_dates
from skytill.operators.relational import upsert_rows
from skytill.operators.tiles import TILE
from skytill.sources.files import Files
from skytill.sources.formats import PARQUET, FileFormat
from skytill.sources.inputs import MissingTablesError


def day_of(segment: str) -> dt.date:
    """Return the partition date of a segment in a date-partitioned table."""
    return dt.date.fromisoformat(segment.rpartition("=")[2])


def write_of(segment: str) -> str:
    """Return the ``write=<id>`` directory name shared by all segments from the same write."""
    return segment.partition("/")[0]


@dataclass(frozen=True)
class Version:
    """A table snapshot: its active segments, those added or removed by the commit, and the caller's commit tag."""

    number: int = 0
    segments: Sequence[str] = ()
    changed: Sequence[str] = ()
    tag: str | None = None

    @property
    def changed_days(self) -> list[dt.date]:
        """The partition dates that changed since the previous version."""
        return sorted(set(map(day_of, self.changed)))


class Table:
    """A versioned table with an explicit schema, optionally partitioned by date.

    Data files are immutable. Each write creates new segments (one directory per date), then
    commits a numbered manifest listing the active segments. Readers use the latest manifest, so
    commits are atomic and a failed write needs no rollback. Concurrent writers are not
    supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day_column: str | None = None,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.day_column = day_column
        self.file_format = file_format
        self._parent, _, self.name = path.rpartition("/")
        self._data = f"{path}/_data"
        self._versions = f"{path}/_versions"
        self._started = f"{path}/_STARTED"
        self._files = Files(spark)

    def version(self) -> Version:
        """Return the latest version, or version 0 if nothing has been committed."""
        number = self._files.last_number(self._versions)
        return (
            Version(**json.loads(self._files.first_line(f"{self._versions}/{number}")))
            if number
            else Version()
        )

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return self._files.exists(f"{self._versions}/1")

    def read(self, days: Collection[dt.date] | None = None) -> DataFrame:
        """Read the table, optionally limited to ``days``. Raise if a write has started but none has committed."""
        if not self.exists() and self._files.exists(self._started):
            raise MissingTablesError([self.name], self._parent)
        return self.rows_so_far(days)

    def rows_so_far(self, days: Collection[dt.date] | None = None) -> DataFrame:
        """Like ``read``, but return an empty DataFrame before the first commit. Intended for incremental writers."""
        return self.read_segments(self.segments(days)).drop("segment")

    def segments(self, days: Collection[dt.date] | None = None) -> list[str]:
        """List the active segments, optionally limited to ``days``."""
        return [
            segment
            for segment in self.version().segments
            if days is None or day_of(segment) in days
        ]

    def read_segments(self, segments: Collection[str]) -> DataFrame:
        """Read the given segments, adding a ``segment`` column with each row's source."""
        read_schema = schemas.schema(self.schema, write=schemas.TEXT)
        df = self.file_format.read(
            self.spark, read_schema, self._data, sorted(segments)
        )
        partition_columns = ["write", self.day_column] if self.day_column else ["write"]
        path_parts = [
            concat(lit(f"{name}="), col(name).cast("string"))
            for name in partition_columns
        ]
        return df.select(
            *self.schema.names, concat_ws("/", *path_parts).alias("segment")
        )

    def unused_folders(self) -> list[str]:
        """List directories from superseded, failed or in-progress writes that the latest version does not reference."""
        active_segments = set(self.segments())
        active_write_dirs, candidates = set(map(write_of, active_segments)), []
        for write_dir in self._files.names(self._data):
            if write_dir not in active_write_dirs:
                candidates.append(write_dir)
            elif self.day_column:
                candidates += [
                    f"{write_dir}/{name}"
                    for name in self._files.names(f"{self._data}/{write_dir}")
                    if "=" in name
                ]
        return [
            f"{self._data}/{folder}"
            for folder in candidates
            if folder not in active_segments
        ]

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        base_version = self.version()
        self._commit(base_version, self._write(rows), base_version.segments, tag)

    def replace_days(
        self, rows: DataFrame, days: Collection[dt.date] = (), tag: str | None = None
    ) -> None:
        """Overwrite the date partitions present in ``rows``, and clear any others listed in ``days``."""
        base_version = self.version()
        added = self._write(rows)
        replaced_days = {*days, *map(day_of, added)}
        self._commit(
            base_version,
            added,
            [
                segment
                for segment in base_version.segments
                if day_of(segment) in replaced_days
            ],
            tag,
        )

    def append(
        self, rows: DataFrame, instead_of: Collection[str] = (), tag: str | None = None
    ) -> None:
        """Append ``rows`` and remove the ``instead_of`` segments in a single commit."""
        self._commit(self.version(), self._write(rows), instead_of, tag)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], tag: str | None = None
    ) -> None:
        """Upsert ``rows`` by ``keys``. In a partitioned table, only the dates present in ``rows`` are rewritten."""
        if self.day_column:
            self.replace_days(
                upsert_rows(
                    self.rows_so_far(collect_distinct_dates(rows, self.day_column)),
                    rows,
                    keys,
                ),
                tag=tag,
            )
        else:
            self.replace(upsert_rows(self.rows_so_far(), rows, keys), tag)

    def _write(self, rows: DataFrame) -> list[str]:
        self._files.mark(self._started)
        write_dir = f"write={uuid.uuid4().hex}"
        writer = self.file_format.writer(
            rows.select(*self.schema.names), self.day_column, TILE in rows.columns
        )
        writer.save(f"{self._data}/{write_dir}")
        if not self.day_column:
            return [write_dir]
        return [
            f"{write_dir}/{name}"
            for name in self._files.names(f"{self._data}/{write_dir}")
            if "=" in name
        ]

    def _commit(
        self,
        base_version: Version,
        added: Collection[str],
        removed: Collection[str],
        tag: str | None,
    ) -> None:
        segments = {*base_version.segments, *added}.difference(removed)
        new_version = Version(
            base_version.number + 1, sorted(segments), sorted({*added, *removed}), tag
        )
        if not self._files.mark(
            f"{self._versions}/{new_version.number}", json.dumps(asdict(new_version))
        ):
            raise RuntimeError(f"Another writer has changed {self.path} meanwhile")
