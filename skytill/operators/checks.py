"""Data quality helpers for loads that keep valid rows and quarantine the rest with a rejection reason."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, nanvl, struct, when

from skytill.functions.parsing import blank_to_null, finite_or_null
from skytill.operators.relational import (
    hash_prefixed_keys,
    join_lookup,
    source_partition_salt,
)

# Maps each rejection reason to the condition that triggers it. Earlier reasons take precedence.
Rules = Mapping[str, Column]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def too_long(max_lengths: Mapping[str, int]) -> Column:
    """Check whether any column exceeds its maximum length in code points."""
    return any_of(length(name) > limit for name, limit in max_lengths.items())


def is_corrupt_record(df: DataFrame) -> Column:
    """Check whether a CSV reader flagged the row as corrupt. Typed sources have no such flag."""
    return col("bad_field").isNotNull() if "bad_field" in df.columns else lit(False)


def first_rejection_reason(rules: Rules) -> Column:
    """Return the first rejection reason that applies to a row, or null if none does."""
    return coalesce(
        *[when(condition, reason) for reason, condition in rules.items()], lit(None)
    )


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Keep rows that pass every rule. Unlike filtering on ``first_rejection_reason``, this allows predicate pushdown."""
    return (
        df.filter(~any_of(condition.eqNullSafe(True) for condition in rules.values()))
        if rules
        else df
    )


def with_missing_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings and NaN with null in every column."""
    cleaners = {
        "string": blank_to_null,
        "double": lambda name: nanvl(name, lit(None).cast("double")),
    }
    return df.withColumns(
        {name: cleaners[dtype](name) for name, dtype in df.dtypes if dtype in cleaners}
    )


def with_finite_numbers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN and infinities with null in the given columns."""
    return df.withColumns({name: finite_or_null(name) for name in columns})


@dataclass(frozen=True)
class UniqueKeyValidator:
    """Enforces a unique key, splitting rows into accepted and rejected sets.

    Exact duplicates are deduplicated. Rows that fail a ``before`` rule are rejected first. If the
    remaining rows for a key conflict, all are rejected, since none is more reliable than another.
    The ``after`` rules then apply to the single remaining row per key.
    """

    rows: DataFrame
    keys: Sequence[str]
    before: Rules
    after: Rules

    @property
    def accepted(self) -> DataFrame:
        """One row for each key that passed validation."""
        deduplicated_df = (
            self._extremes()
            .filter(col("_least") == col("_greatest"))
            .select(*self.keys, "_least.*")
        )
        return filter_valid_rows(deduplicated_df, self.after)

    @property
    def refused(self) -> DataFrame:
        """The distinct rejected rows, each with a ``reason``."""
        conflicts = self._extremes().filter(col("_least") != col("_greatest"))
        conflict_flags = conflicts.select(*self.keys, lit(True).alias("_contested"))
        flagged_df = join_lookup(
            self.rows,
            conflict_flags,
            self.keys,
            "left",
            spread_by=[source_partition_salt()],
        )
        reason = first_rejection_reason(
            {**self.before, "conflicting_key": col("_contested"), **self.after}
        )
        return (
            flagged_df.select(*self.rows.columns, reason.alias("reason"))
            .dropna(subset="reason")
            .distinct()
        )

    @property
    def _values(self) -> list[str]:
        return [name for name in self.rows.columns if name not in self.keys]

    def _extremes(self) -> DataFrame:
        # A key's min and max rows are equal if and only if all its rows are identical. Unlike a
        # distinct count, min and max reduce a hot key to two rows before the shuffle.
        row = struct(*self._values)
        grouped = filter_valid_rows(self.rows, self.before).groupBy(
            *hash_prefixed_keys(self.keys)
        )
        return grouped.agg(F.min(row).alias("_least"), F.max(row).alias("_greatest"))
