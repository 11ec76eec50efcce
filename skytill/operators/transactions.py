"""Validation and deduplication of raw invoice lines into one transaction per invoice and product."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, substring, to_date, when, xxhash64

from skytill import schemas
from skytill.functions import evaluate_once
from skytill.functions.money import AMOUNT_LIMIT, exact_sum, sum_or_zero
from skytill.functions.parsing import blank_to_null, parse_timestamp
from skytill.operators.checks import (
    Rules,
    any_of,
    first_rejection_reason,
    filter_valid_rows,
    too_long,
    is_corrupt_record,
)
from skytill.operators.ordering import add_row_number
from skytill.operators.references import ForeignKeyCheck
from skytill.operators.relational import (
    LOW_SALT_FACTOR,
    first_per_key,
    join_lookup,
    source_partition_salt,
)
from skytill.operators.sampling import Sample, sample_if_large
from skytill.operators.sieve import BloomFilter
from skytill.operators.tiles import TILE, range_partition_by_day
from skytill.session import materialize

TRANSACTION_KEY = ["transaction_id", "product_id"]
# Deduplication keeps the first sale per invoice and product in this sort order.
DEDUP_ORDER = ["sold_at", "store_id", "customer_id"]
INVOICE_ID_LIMIT = 100


@dataclass(frozen=True)
class LineCheck:
    """Validates invoice lines with field rules and foreign key checks against stores and products."""

    lines: DataFrame
    stores: DataFrame
    products: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The valid lines, cast and renamed to match the transaction columns."""
        return self._accept(self.lines)

    @cached_property
    def sample(self) -> Sample | None:
        """A materialized sample of the valid lines with their ``date``, or ``None`` for small inputs."""
        if sample := sample_if_large(self.lines):
            return replace(
                sample,
                rows=materialize(
                    self._accept(sample.rows).withColumn("date", to_date("sold_at"))
                ),
            )
        return None

    @property
    def transactions(self) -> DataFrame:
        """The valid lines, merged and deduplicated to one row per invoice and product."""
        return to_transactions(self.accepted, self.sample)

    @property
    def transactions_to_store(self) -> DataFrame:
        """The ``transactions``, range-partitioned by day for large inputs to avoid another shuffle on write.

        Same-day duplicates are co-located and resolved within their tile. Only multi-day invoices
        and hot invoice ids need to be deduplicated before partitioning.
        """
        if self.sample is None:
            return self.transactions
        hot_keys = self.sample.hot_values("transaction_id")
        cross_tile_filter = BloomFilter(
            _find_cross_tile_invoices(self.lines, hot_keys), "invoice_id"
        )
        sales = self._accept(cross_tile_filter.far(self.lines)).withColumn(
            "date", to_date("sold_at")
        )
        sales = sales.unionByName(
            to_transactions(self._accept(cross_tile_filter.near(self.lines)))
        )
        salt = xxhash64(
            "transaction_id",
            when(col("transaction_id").isin(hot_keys), col("product_id")),
        )
        merged = merge_lines(
            range_partition_by_day(sales, self.sample, salt), "date", TILE
        )
        deduplicated = first_per_key(
            merged, ["date", TILE, *TRANSACTION_KEY], DEDUP_ORDER, ["date"]
        )
        return deduplicated.select(*schemas.TIMED_TRANSACTIONS.names, TILE)

    @property
    def judged(self) -> DataFrame:
        """All input lines unchanged, plus a rejection ``reason`` that is null for valid lines."""
        reason = first_rejection_reason({**self._field_rules, **self._reference_rules})
        return self._references.mark(_with_parsed_time(self.lines)).select(
            *self.lines.columns, reason.alias("reason")
        )

    @property
    def refused(self) -> DataFrame:
        """The rejected lines, including duplicates, with their ``reason``."""
        return self.judged.dropna(subset="reason")

    @cached_property
    def _references(self) -> ForeignKeyCheck:
        return ForeignKeyCheck(
            self.lines, {"product_id": self.products, "store_id": self.stores}
        )

    def _accept(self, lines: DataFrame) -> DataFrame:
        well_formed = filter_valid_rows(_with_parsed_time(lines), self._field_rules)
        return filter_valid_rows(
            self._references.mark(well_formed), self._reference_rules
        ).select(
            col("invoice_id").alias("transaction_id"),
            col("_time").alias("sold_at"),
            "store_id",
            "product_id",
            col("quantity").cast("long"),
            col("line_total").cast("double").alias("total_amount"),
            "customer_id",
        )

    @property
    def _field_rules(self) -> Rules:
        text_cols = [
            blank_to_null(col(name).cast("string"))
            for name in ("invoice_id", "sold_at")
        ]
        id_cols = [col(name) for name in ("store_id", "product_id", "customer_id")]
        return {
            "unreadable_field": is_corrupt_record(self.lines),
            "missing_key": any_of(key.isNull() for key in text_cols + id_cols),
            "too_long": too_long({"invoice_id": INVOICE_ID_LIMIT}),
            "bad_time": col("_time").isNull(),
            "amount_too_large": F.abs(col("line_total").cast("double")) >= AMOUNT_LIMIT,
        }

    @property
    def _reference_rules(self) -> Rules:
        return {
            f"unknown_{name}": ForeignKeyCheck.is_unknown(f"{name}_id")
            for name in ("store", "product")
        }


def _with_parsed_time(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "_time", evaluate_once(parse_timestamp(col("sold_at").cast("string")))
    )


def _find_cross_tile_invoices(lines: DataFrame, hot_keys: list[str]) -> DataFrame:
    # Include invalid lines to avoid the cost of validation. They can only add invoices to the result.
    day = substring(col("sold_at").cast("string"), 1, len("yyyy-MM-dd")).try_cast(
        "date"
    )
    invoices = lines.groupBy("invoice_id").agg(
        (F.min(day) != F.max(day)).alias("spans_days")
    )
    return invoices.filter(col("spans_days") | col("invoice_id").isin(hot_keys))


def merge_lines(valid_lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate valid lines by invoice, product, time, store, customer and ``extra_keys``."""
    return valid_lines.groupBy(*TRANSACTION_KEY, *DEDUP_ORDER, *extra_keys).agg(
        count("*").alias("line_count"),
        sum_or_zero("quantity").alias("quantity"),
        exact_sum("total_amount").alias("total_amount"),
    )


def to_transactions(valid_lines: DataFrame, sample: Sample | None = None) -> DataFrame:
    """Merge valid lines and keep the first sale per invoice and product.

    Both steps reduce rows map-side before shuffling, so neither heavily duplicated lines nor a hot
    invoice id can overload a task. Existing transactions can be passed back in with new lines,
    which gives the same result as loading all lines at once.

    Given a ``sample`` of the lines, only the hot invoices it identifies go through both shuffles.
    The rest are shuffled once by invoice id, which also lets their lines compress far better.
    """
    if sample is None:
        return _deduplicate_sales(valid_lines)
    hot_keys = sample.hot_values("transaction_id")
    if not hot_keys:
        return _deduplicate_sales_by_invoice(valid_lines)
    is_hot = col("transaction_id").isin(hot_keys)
    return _deduplicate_sales_by_invoice(valid_lines.filter(~is_hot)).unionByName(
        _deduplicate_sales(valid_lines.filter(is_hot))
    )


def _deduplicate_sales_by_invoice(valid_lines: DataFrame) -> DataFrame:
    return _deduplicate_sales(
        valid_lines.repartition("transaction_id"), "transaction_id"
    )


def _deduplicate_sales(valid_lines: DataFrame, *partition_cols: str) -> DataFrame:
    deduplicated = first_per_key(
        merge_lines(valid_lines), TRANSACTION_KEY, DEDUP_ORDER, partition_cols
    )
    return deduplicated.withColumn("date", to_date("sold_at")).select(
        *schemas.TIMED_TRANSACTIONS.names
    )


def find_dropped_duplicates(valid_lines: DataFrame) -> DataFrame:
    """Return the merged lines dropped as duplicates of an earlier sale of the same invoice and product.

    ``position`` is the row's rank among those sales, starting at 2. ``kept_sold_at`` is the retained sale's timestamp.
    """
    has_conflict = any_of(F.min(name) != F.max(name) for name in DEDUP_ORDER)
    keys = valid_lines.groupBy(*TRANSACTION_KEY).agg(has_conflict.alias("contested"))
    duplicate_keys = materialize(keys.filter("contested").drop("contested"))
    duplicates = join_lookup(
        valid_lines,
        duplicate_keys,
        TRANSACTION_KEY,
        "left_semi",
        spread_by=[source_partition_salt()],
    )

    numbered = add_row_number(
        merge_lines(duplicates), [*TRANSACTION_KEY, *DEDUP_ORDER], "place"
    )
    first_sales = numbered.groupBy(*TRANSACTION_KEY).agg(
        F.min("place").alias("first_place"), F.min("sold_at").alias("kept_sold_at")
    )
    joined = join_lookup(
        numbered,
        first_sales,
        TRANSACTION_KEY,
        spread_by=["place"],
        copies=LOW_SALT_FACTOR,
    )
    return joined.filter(col("place") > col("first_place")).select(
        *TRANSACTION_KEY,
        (col("place") - col("first_place") + 1).cast("int").alias("position"),
        *DEDUP_ORDER,
        "line_count",
        "quantity",
        "total_amount",
        "kept_sold_at",
    )
