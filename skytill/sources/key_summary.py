"""A data-skipping index that finds the table segments that may contain given ids."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    left,
    length,
    lit,
    substring_index,
)

from skytill import schemas
from skytill.sources.files import Files
from skytill.sources.formats import PARQUET
from skytill.sources.tables import Table, write_of

_SUMMARY_SCHEMA = schemas.schema(stem=schemas.TEXT, segment=schemas.TEXT)
# Ids that differ only in this many trailing characters share one index entry.
_IGNORED_SUFFIX_LENGTH = 3


@dataclass(frozen=True)
class KeySummary:
    """An index of the distinct string id prefixes (``stem``) in each segment, stored alongside the table.

    Sequential ids, from any number of sequences, need one entry per thousand ids. Random ids
    need one entry each, which makes the index larger but no less selective.
    """

    table: Table
    column: str

    def update(self) -> None:
        """Index any writes that are not yet indexed, scanning each once."""
        segments = self.table.segments()
        fs = Files(self.table.spark)
        for write_id in set(map(write_of, segments)):
            if not fs.exists(f"{self._folder}/{write_id}/_READY"):
                df = self.table.read_segments(
                    [segment for segment in segments if write_of(segment) == write_id]
                )
                self._save(write_id, df.select(self._stem, "segment"))

    def outline(self, df: DataFrame) -> DataFrame:
        """Return the distinct ``stem`` and ``day`` pairs of rows to be written to the table."""
        return df.select(self._stem, col(self.table.day_column).alias("day")).distinct()

    def carry_over(
        self, new_prefixes_df: DataFrame, replaced_segments: Collection[str]
    ) -> None:
        """Index the latest write without scanning it.

        The id and day of every written row must be covered by ``new_prefixes_df`` (see ``outline``) or by
        ``replaced_segments``. Stale entries for rows the write dropped only cause an extra segment scan.
        """
        for write_id in {
            write_of(segment)
            for segment in self.table.version().changed
            if segment not in replaced_segments
        }:
            previous_entries_df = self._entries(replaced_segments).filter(
                col("segment").isin(*replaced_segments)
            )
            previous_prefixes_df = previous_entries_df.select(
                "stem", substring_index("segment", "=", -1).cast("date").alias("day")
            )
            segment = concat(
                lit(f"{write_id}/{self.table.day_column}="), col("day").cast("string")
            )
            self._save(
                write_id,
                previous_prefixes_df.unionByName(new_prefixes_df).select(
                    "stem", segment.alias("segment")
                ),
            )

    def rows_near(self, incoming_df: DataFrame) -> DataFrame:
        """Read the segments that may share an id with ``incoming_df``, including each row's ``segment``.

        ``incoming_df`` can be either the incoming rows or the result of calling ``outline`` on them.
        """
        self.update()
        segments = set(self.table.segments())
        if segments:
            prefixes_df = incoming_df.select(
                self._stem if self.column in incoming_df.columns else "stem"
            ).distinct()
            matched_df = self._entries(segments).join(prefixes_df, "stem", "left_semi")
            segments.intersection_update(
                matched_df.agg(collect_set("segment")).first()[0]
            )
        return self.table.read_segments(segments)

    def _entries(self, segments: Collection[str]) -> DataFrame:
        return PARQUET.read(
            self.table.spark,
            _SUMMARY_SCHEMA,
            self._folder,
            sorted(set(map(write_of, segments))),
        )

    def _save(self, write_id: str, entries_df: DataFrame) -> None:
        # Appending is safe: output from an interrupted attempt only adds duplicate entries.
        entries_df.distinct().write.parquet(f"{self._folder}/{write_id}", mode="append")
        Files(self.table.spark).mark(f"{self._folder}/{write_id}/_READY")

    @property
    def _folder(self) -> str:
        return f"{self.table.path}/_stems/{self.column}"

    @property
    def _stem(self) -> Column:
        return left(
            col(self.column), length(self.column) - _IGNORED_SUFFIX_LENGTH
        ).alias("stem")
