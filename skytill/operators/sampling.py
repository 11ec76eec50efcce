"""Sampling of large tables to choose a shuffle strategy. Sampling never affects query results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skytill.operators.relational import source_bytes

# A task can group and sort this many sales rows in a few hundred megabytes of memory.
ROWS_PER_TASK = 1_000_000
# Up to this size, shuffling a table is cheaper than sampling it.
LARGE_TABLE_BYTES = 32 << 20
SAMPLED_SHARE = 0.001


@dataclass(frozen=True)
class Sample:
    """A random sample of ``rows``, with its sampling fraction ``share`` and source size ``table_bytes``."""

    rows: DataFrame
    share: float
    table_bytes: int

    def hot_values(self, column: str) -> list:
        """Return the hot keys, estimated to exceed ``ROWS_PER_TASK`` rows each, so there are fewer keys than tasks."""
        hot_key_counts = (
            self.rows.groupBy(column)
            .count()
            .filter(col("count") > ROWS_PER_TASK * self.share)
        )
        return [value for value, _ in hot_key_counts.collect()]


def is_large(rows: DataFrame) -> bool:
    """Return whether a table is large enough to justify extra steps to avoid a shuffle."""
    return source_bytes(rows) > LARGE_TABLE_BYTES


def sample_if_large(rows: DataFrame) -> Sample | None:
    """Return a sample if the table is large, otherwise ``None``."""
    return (
        Sample(rows.sample(SAMPLED_SHARE, seed=0), SAMPLED_SHARE, source_bytes(rows))
        if is_large(rows)
        else None
    )
