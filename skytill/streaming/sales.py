"""Micro-batch handlers for incoming invoice lines.

Updates are additive, so a batch must not be applied twice. Each table records the tag of its
latest commit, which is used to detect and skip a batch replayed after a restart.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, isnull, lit, struct

from skytill.functions.days import collect_distinct_dates
from skytill.operators import fact
from skytill.operators.relational import source_bytes, union_all
from skytill.operators.sampling import is_large
from skytill.operators.sieve import BloomFilter
from skytill.operators.tiles import TILE
from skytill.operators.transactions import TRANSACTION_KEY, LineCheck, to_transactions
from skytill.plans.load import check_lines
from skytill.session import cached, scratch_table, run_concurrently
from skytill.sources.formats import DENSE_PARQUET, repartition_by_day
from skytill.sources.key_summary import KeySummary
from skytill.sources.tables import Table, day_of
from skytill.sources.warehouse import Warehouse
from skytill.streaming.weather import reload_days

# A date partition with at least this many segments is compacted when a batch appends to it.
MOST_SEGMENTS_PER_DAY = 16
# Files of this size are not worth compacting.
_FULL_FILE_BYTES = 4 << 20


def add_transactions(warehouse: Warehouse, lines: DataFrame, tag: str) -> list[dt.date]:
    """Merge a batch of invoice lines into the transactions table and return the changed dates.

    A line may add to or supersede a transaction on any date. Only segments that may contain its
    invoice are scanned, and only those with a matching key or due for compaction are rewritten.
    """
    table = warehouse.transactions
    key_summary = KeySummary(table, "transaction_id")

    def merge_batch(validation: LineCheck) -> None:
        large = validation.sample is not None
        with (
            scratch_table(
                validation.transactions_to_store.drop(TILE), **DENSE_PARQUET.options
            ) as arrived,
            scratch_table(key_summary.outline(arrived)) as batch_summary,
            _find_key_conflicts(
                key_summary.rows_near(batch_summary), arrived, large
            ) as (conflicts, scanned_df),
        ):
            conflict_segments = conflicts.agg(collect_set("segment")).first()[0]
            stale_segments = {
                *conflict_segments,
                *_segments_to_compact(table, batch_summary),
            }
            stored = table.read_segments(stale_segments)
            partitioned_dfs, unpartitioned_dfs = [], []
            (
                partitioned_dfs
                if is_large(stored) and not _needs_compaction(stored, stale_segments)
                else unpartitioned_dfs
            ).append(stored)
            (partitioned_dfs if large else unpartitioned_dfs).append(arrived)
            if partitioned_dfs:
                rewrite_df = scanned_df.filter(
                    isnull("segment") | col("segment").isin(conflict_segments)
                )
                # Segments selected only for compaction may not have been scanned.
                candidates = union_all(
                    [
                        rewrite_df,
                        table.read_segments(
                            stale_segments.difference(conflict_segments)
                        ),
                    ]
                )
                merged_df = _merge_partitioned_transactions(
                    partitioned_dfs, unpartitioned_dfs, conflicts, candidates
                )
            else:
                merged_df = _merge_transactions(stored, arrived, conflicts)
            table.append(merged_df, instead_of=stale_segments, tag=tag)
            key_summary.carry_over(batch_summary, stale_segments)

    return _apply_idempotently(warehouse, table, lines, tag, merge_batch)


def _merge_transactions(
    stored: DataFrame, arrived: DataFrame, conflicts: DataFrame
) -> DataFrame:
    """Merge stored and incoming transactions, resolving each key in ``conflicts`` to a single row."""
    unmatched_df = union_all([stored, arrived]).join(
        conflicts, TRANSACTION_KEY, "left_anti"
    )
    matched_df = union_all(
        [conflicts, arrived.join(conflicts, TRANSACTION_KEY, "left_semi")]
    )
    return union_all([unmatched_df, to_transactions(matched_df)])


def _merge_partitioned_transactions(
    partitioned_dfs: list[DataFrame],
    unpartitioned_dfs: list[DataFrame],
    conflicts: DataFrame,
    candidates: DataFrame,
) -> DataFrame:
    """Like ``_merge_transactions``, but shuffle date-partitioned rows only if their invoice may conflict.

    Those rows are read from ``candidates``: either all rows, or those passing a Bloom filter that
    covers every conflicting invoice. A filter built on a subset of its IDs never admits extra rows.
    """
    conflict_filter = BloomFilter(conflicts, "transaction_id")
    to_shuffle = union_all(
        [
            *map(conflict_filter.far, unpartitioned_dfs),
            to_transactions(conflict_filter.near(candidates)),
        ]
    )
    # A tile column, whatever its value, tells the table writer to keep the existing partitioning.
    return union_all(
        [
            *map(conflict_filter.far, partitioned_dfs),
            repartition_by_day(to_shuffle, "date"),
        ]
    ).withColumn(TILE, lit(0))


def _needs_compaction(stored: DataFrame, segments: set[str]) -> bool:
    """Return whether the segments contain enough small files to warrant compaction."""
    num_days = len(set(map(day_of, segments)))
    return (
        len(stored.inputFiles())
        >= MOST_SEGMENTS_PER_DAY * num_days + source_bytes(stored) // _FULL_FILE_BYTES
    )


@contextmanager
def _find_key_conflicts(
    stored: DataFrame, arrived: DataFrame, large: bool
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield a scratch table of stored rows whose key is also in the batch, and the rows scanned to find them.

    Large tables are Bloom-filtered to shared invoices and materialized for reuse downstream. A
    ``large`` batch has too many IDs for a Bloom filter, so they are first intersected with the
    stored IDs. Among the scanned rows, incoming rows have a null ``segment``.
    """
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(scratch_table(df, **DENSE_PARQUET.options))

        if large:
            join_keys = ["transaction_id"]
            stored_ids, incoming_ids = (
                df.select(*join_keys).distinct() for df in (stored, arrived)
            )
            shared_ids = materialize(
                stored_ids.join(incoming_ids.hint("merge"), join_keys, "left_semi")
            )
            combined_df = union_all([stored, arrived])
            candidates = (
                combined_df.limit(0)
                if shared_ids.isEmpty()
                else materialize(
                    BloomFilter(shared_ids, "transaction_id").near(combined_df)
                )
            )
            stored, arrived = candidates.filter(
                "segment IS NOT NULL"
            ), candidates.filter("segment IS NULL")
        elif is_large(stored):
            stored = materialize(BloomFilter(arrived, "transaction_id").near(stored))
        yield materialize(
            stored.join(arrived.hint("merge"), TRANSACTION_KEY, "left_semi")
        ), union_all([stored, arrived])


def _segments_to_compact(table: Table, batch_summary: DataFrame) -> list[str]:
    segment_counts = Counter(map(day_of, table.segments()))
    fragmented_days = {
        day for day, count in segment_counts.items() if count >= MOST_SEGMENTS_PER_DAY
    }
    return (
        table.segments(
            fragmented_days.intersection(collect_distinct_dates(batch_summary, "day"))
        )
        if fragmented_days
        else []
    )


def add_hourly_sales(warehouse: Warehouse, lines: DataFrame, tag: str) -> list[dt.date]:
    """Add a batch of invoice lines to the hourly sales totals and return the rewritten dates."""
    table = warehouse.store_hours

    def merge_batch(validation: LineCheck) -> None:
        with cached(fact.hourly_sales(validation.accepted)) as batch_totals:
            days = collect_distinct_dates(batch_totals)
            totals = fact.merge_hourly_sales(
                table.rows_so_far(days).drop("is_rainy").unionByName(batch_totals)
            )
            stores = warehouse.stores.read()
            weather = warehouse.weather.read(days)
            table.replace_days(
                fact.with_store_and_weather(totals, stores, weather, ["hour_start"]),
                tag=tag,
            )

    return _apply_idempotently(warehouse, table, lines, tag, merge_batch)


def _apply_idempotently(
    warehouse: Warehouse,
    table: Table,
    lines: DataFrame,
    tag: str,
    merge_batch: Callable[[LineCheck], None],
) -> list[dt.date]:
    if table.version().tag != tag:
        validation = check_lines(warehouse, lines)
        warehouse.quarantine(f"lines_for_{table.name}", validation.refused, tag)
        merge_batch(validation)
    return table.version().changed_days


def union_lines_and_weather(lines: DataFrame, weather_records: DataFrame) -> DataFrame:
    """Union both streams so that they share a checkpoint. Each row holds either a ``line`` or a ``record`` struct."""
    return union_all(
        [
            lines.select(struct("*").alias("line")),
            weather_records.select(struct("*").alias("record")),
        ]
    )


def update_store_days(
    warehouse: Warehouse, batch: DataFrame, tag: str
) -> list[dt.date]:
    """Apply a batch from ``union_lines_and_weather`` and recompute daily store sales for the affected dates."""

    def unpack_struct(name: str) -> DataFrame:
        return batch.filter(col(name).isNotNull()).select(f"{name}.*")

    def reload_weather() -> list[dt.date]:
        # Micro-batches get no predicate pushdown, so materialize the weather to avoid rescanning the invoice lines.
        with scratch_table(unpack_struct("record")) as weather_records:
            return reload_days(warehouse, weather_records, tag)

    sales_days, weather_days = run_concurrently(
        warehouse.spark,
        lambda: add_transactions(warehouse, unpack_struct("line"), tag),
        reload_weather,
    )
    days = sorted({*sales_days, *weather_days})
    daily_sales = fact.store_days(
        warehouse.transactions.read(days),
        warehouse.stores.read(),
        warehouse.weather.read(days),
    )
    warehouse.store_days.replace_days(daily_sales, days)
    return days
