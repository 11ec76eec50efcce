"""Partitioning of sales by day and product, so downstream aggregations, joins and writes share one shuffle.

A tile is a partition holding the sales of one day bucket and one product bucket. Lookup tables too large
to broadcast are replicated to the tiles that need them, so the wider joined rows are never reshuffled.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    unix_date,
)

from skytill.functions.money import cents
from skytill.operators.relational import fits_broadcast, source_bytes
from skytill.operators.sampling import ROWS_PER_TASK, Sample

# Tile id column. Its presence means the data is partitioned by tile, so each day spans few partitions.
TILE = "_tile"

_AMOUNTS = ("total_amount", "total_sales")
_PRODUCT_GROUPS = (1, 2, 4, 8, 16, 32, 64)
# Dates this many days apart share a bucket for counting and partitioning.
_DAY_CYCLE = 1024
# Maximum ratio of the largest tile's row count to that of an even split.
_MAX_SKEW = 2
# Maximum ratio of replicated lookup bytes to sales bytes. Above this, a shuffle per join is cheaper.
_MAX_REPLICATION = 4


@dataclass(frozen=True)
class TileGrid:
    """A grid of day buckets by product buckets, with one partition per tile."""

    day_groups: int
    product_groups: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by tile. Without a ``date`` or ``product_id`` column, rows are replicated along that axis."""
        day_bucket = (
            pmod(unix_date("date"), lit(self.day_groups))
            if "date" in df.columns
            else _explode_group_ids(self.day_groups)
        )
        product_bucket = (
            _product_group(self.product_groups)
            if "product_id" in df.columns
            else _explode_group_ids(self.product_groups)
        )
        bucketed = df.withColumn("_days", day_bucket).withColumn(
            "_products", product_bucket
        )
        with_tile_id = bucketed.withColumn(
            TILE, col("_days") * self.product_groups + col("_products")
        )
        return _repartition_by_tile(
            with_tile_id.drop("_days", "_products"),
            self.day_groups * self.product_groups,
        )

    def join(
        self,
        tiled_df: DataFrame,
        lookup: DataFrame,
        on: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join a lookup table to rows already partitioned by this grid, without reshuffling those rows."""
        if fits_broadcast(lookup):
            return tiled_df.join(broadcast(lookup), list(on), how)
        return tiled_df.join(self.deal(lookup).hint("merge"), [*on, TILE], how)

    def copies(self, table: DataFrame) -> int:
        """Return a table's replication factor: the number of tiles that receive each row."""
        bucket_counts = {"date": self.day_groups, "product_id": self.product_groups}
        return math.prod(
            count
            for column, count in bucket_counts.items()
            if column not in table.columns
        )


def choose_tile_grid(sample: Sample | None, *lookups: DataFrame) -> TileGrid | None:
    """Choose the grid that balances the sampled sales with the least replication of ``lookups``.

    Return ``None`` if there is no sample, if sales are skewed toward a few days and products, or if
    the lookups are too large relative to the sales. Salted joins suit those cases.
    """
    if sample is None:
        return None
    # Collects at most one row per calendar day and product bucket.
    counts = (
        sample.rows.groupBy(unix_date("date"), _product_group(_PRODUCT_GROUPS[-1]))
        .count()
        .collect()
    )
    sample_size = sum(count for *_, count in counts)
    num_tiles = _target_tile_count(sample, sample_size)
    lookup_sizes = [source_bytes(table) for table in lookups]

    def is_balanced(grid: TileGrid) -> bool:
        rows_per_tile = Counter()
        for day, product_bucket, count in counts:
            rows_per_tile[
                day % grid.day_groups, product_bucket % grid.product_groups
            ] += count
        return (
            0
            < max(rows_per_tile.values(), default=0)
            <= _MAX_SKEW * sample_size / num_tiles
        )

    def estimate_replicated_bytes(grid: TileGrid) -> int:
        return sum(
            size * grid.copies(table) for size, table in zip(lookup_sizes, lookups)
        )

    grids = [
        TileGrid(math.ceil(num_tiles / num_buckets), num_buckets)
        for num_buckets in _PRODUCT_GROUPS
    ]
    candidates = [
        grid
        for grid in grids
        if estimate_replicated_bytes(grid) <= _MAX_REPLICATION * sample.table_bytes
    ]
    return min(
        filter(is_balanced, candidates), key=estimate_replicated_bytes, default=None
    )


def range_partition_by_day(df: DataFrame, sample: Sample, salt: Column) -> DataFrame:
    """Range-partition by day into balanced tiles, co-locating rows with the same ``date`` and ``salt`` hash.

    The sample's cumulative row count by day is split into equal ranges, so a low-volume day falls
    in one tile and a high-volume day spans as many as it needs.
    """
    day = pmod(unix_date("date"), lit(_DAY_CYCLE))
    counts = dict(sample.rows.groupBy(day).count().collect())
    bounds = list(
        itertools.accumulate(
            (counts.get(bucket, 0) for bucket in range(_DAY_CYCLE)), initial=0
        )
    )
    offsets = expr(f"array({', '.join(f'{bound}L' for bound in bounds)})")
    num_tiles = _target_tile_count(sample, bounds[-1])
    position = offsets[day] + pmod(
        salt, greatest(offsets[day + 1] - offsets[day], lit(1))
    )
    return _repartition_by_tile(
        df.withColumn(TILE, (position * num_tiles / (bounds[-1] + 1)).cast("int")),
        num_tiles,
    )


def _repartition_by_tile(df: DataFrame, num_tiles: int) -> DataFrame:
    # Shuffle amounts as cents, whose bytes are mostly zero and compress far better than doubles.
    amount_cols = [name for name in _AMOUNTS if name in df.columns]
    repartitioned = df.withColumns(
        {name: cents(name) for name in amount_cols}
    ).repartitionById(num_tiles, TILE)
    return repartitioned.withColumns({name: col(name) / 100 for name in amount_cols})


def _target_tile_count(sample: Sample, sample_size: int) -> int:
    parallelism = sample.rows.sparkSession.sparkContext.defaultParallelism
    return max(2 * parallelism, math.ceil(sample_size / sample.share / ROWS_PER_TASK))


def _product_group(num_buckets: int) -> Column:
    return pmod(F.hash(col("product_id").cast("long")), lit(num_buckets))


def _explode_group_ids(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))
