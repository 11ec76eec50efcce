"""Bloom filtering of a large table before a join, to avoid shuffling rows that cannot match."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Filter size in 64-bit words. Gives a false positive rate of about 1% for one million ids.
WORDS = 1 << 18


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over the ids in ``column`` of the ``listed`` DataFrame.

    The filter is broadcast, and its size is bounded regardless of the number of ids. More ids only
    produce more false positives, which the subsequent exact join removes.
    """

    listed: DataFrame
    column: str

    def near(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose id is in ``listed``, plus any false positives."""
        return self._where(rows, self._may_be_listed)

    def far(self, rows: DataFrame) -> DataFrame:
        """Return the complement of ``near``: rows whose id is definitely not in ``listed``."""
        return self._where(rows, ~self._may_be_listed)

    def _where(self, rows: DataFrame, condition: Column) -> DataFrame:
        word_index = pmod(self._hash, lit(WORDS))
        bitset = self.listed.groupBy(word_index.alias("_word")).agg(
            bit_or(self._bits).alias("_bits")
        )
        joined = rows.withColumn("_word", word_index).join(
            broadcast(bitset), "_word", "left"
        )
        return joined.filter(condition).select(*rows.columns)

    @property
    def _hash(self) -> Column:
        return xxhash64(col(self.column).cast("string"))

    @property
    def _bits(self) -> Column:
        positions = [
            shiftright(self._hash, shift).bitwiseAND(63).cast("int")
            for shift in (40, 48, 56)
        ]
        one = lit(1).cast("long")
        return reduce(
            lambda acc, bit: acc.bitwiseOR(bit),
            [call_function("shiftleft", one, pos) for pos in positions],
        )

    @property
    def _may_be_listed(self) -> Column:
        return col("_bits").bitwiseAND(self._bits).eqNullSafe(self._bits)
