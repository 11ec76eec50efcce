"""Foreign key validation that avoids shuffling the large referencing table."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode,
)

from skytill.operators.relational import (
    fits_broadcast,
    join_lookup,
    source_partition_salt,
    union_all,
)
from skytill.session import materialize

# Maximum number of ids to broadcast (a few tens of megabytes).
MOST_BROADCAST_ORPHANS = 1_000_000


class ForeignKeyCheck:
    """Detect foreign key values in ``rows`` that are missing from their referenced tables.

    Small referenced tables are broadcast. For a large one, the distinct ids in ``rows`` are joined
    to it once and only the orphaned ids are broadcast. If most ids are orphans, for example when
    checking against a partial catalogue, the matched ids are broadcast instead.
    """

    def __init__(
        self,
        rows: DataFrame,
        tables: Mapping[str, DataFrame],
        max_broadcast_ids: int = MOST_BROADCAST_ORPHANS,
    ):
        ids_by_key = {key: table.select(key) for key, table in tables.items()}
        self._small = {
            key: known_ids
            for key, known_ids in ids_by_key.items()
            if fits_broadcast(known_ids)
        }
        self._large = [key for key in ids_by_key if key not in self._small]
        if self._large:
            used_ids = (
                rows.select(posexplode(array(*self._large)).alias("table", "id"))
                .dropna()
                .distinct()
            )
            known_ids = union_all(
                ids_by_key[key].select(lit(table_idx), key).toDF("table", "id")
                for table_idx, key in enumerate(self._large)
            )
            known_ids = known_ids.distinct().withColumn("listed", lit(True))
            # Force a sort-merge join: Spark underestimates a single column's size and would broadcast these ids.
            self._used = materialize(
                used_ids.join(known_ids.hint("merge"), ["table", "id"], "left").fillna(
                    {"listed": False}
                )
            )
            counts = self._used.groupBy("table", "listed").count().collect()
            self._counts = Counter(
                {
                    (table_idx, is_matched): count
                    for table_idx, is_matched, count in counts
                }
            )
            lookup_sizes = [
                min(self._counts[table_idx, True], self._counts[table_idx, False])
                for table_idx in range(len(self._large))
            ]
            self._few_ids = sum(lookup_sizes) <= max_broadcast_ids

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add the flag columns read by ``is_unknown``. ``rows`` must be the original rows or a subset of them."""
        for key, known_ids in self._small.items():
            # Filtering on the flag turns this into an inner join, where Spark could otherwise broadcast ``rows``.
            joined = rows.join(
                broadcast(known_ids.withColumn("_listed", lit(True))), key, "left"
            )
            rows = joined.withColumn(f"_unknown_{key}", isnull("_listed")).drop(
                "_listed"
            )
        for table_idx, key in enumerate(self._large):
            use_matched = self._counts[table_idx, True] < self._counts[table_idx, False]
            lookup_ids = self._used.filter(
                (col("table") == table_idx) & (col("listed") == use_matched)
            )
            lookup = lookup_ids.select("id", lit(True)).toDF(key, "_found")
            if self._few_ids:
                joined = rows.join(broadcast(lookup), key, "left")
            else:
                joined = join_lookup(
                    rows, lookup, [key], "left", spread_by=[source_partition_salt()]
                )
            is_unknown = (
                isnull("_found") if use_matched else isnotnull("_found") | isnull(key)
            )
            rows = joined.withColumn(f"_unknown_{key}", is_unknown).drop("_found")
        return rows

    @staticmethod
    def is_unknown(key: str) -> Column:
        """Return the flag added by ``mark``: true if column ``key`` is null or has no match in its referenced table."""
        return col(f"_unknown_{key}")
