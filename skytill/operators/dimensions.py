"""Validate raw store and product rows to build the two dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from skytill import schemas
from skytill.operators.checks import (
    UniqueKeyValidator,
    first_rejection_reason,
    filter_valid_rows,
    too_long,
    is_corrupt_record,
    with_missing_as_null,
)
from skytill.operators.relational import LOW_SALT_FACTOR, join_lookup, union_all

# Mappings from raw column names to dimension column names.
STORE_COLUMN_MAPPING = {
    "city": "location",
    "country": "region",
    "number_of_employees": "size",
    "zip_code": "opening_date",
}
PRODUCT_COLUMN_MAPPING = {"description_en": "product_name", "production_cost": "price"}

# Maximum string length per column, in code points.
STORE_MAX_LENGTHS = {
    "store_name": 100,
    "location": 100,
    "region": 50,
    "size": 20,
    "opening_date": 20,
}
PRODUCT_MAX_LENGTHS = {
    "product_name": 100,
    "category": 50,
    "temperature_sensitivity": 20,
    "rainfall_sensitivity": 20,
}

# The default used when a source file lacks a sensitivity column, and the value that findings filter on.
DEFAULT_SENSITIVITY = "medium"
HIGH_SENSITIVITY = "High"
DEFAULT_SENSITIVITIES = dict.fromkeys(schemas.SENSITIVITIES, DEFAULT_SENSITIVITY)


def validate_stores(raw_stores: DataFrame) -> UniqueKeyValidator:
    """Reject stores with a missing ID, conflicting rows for the same ID, or strings over the length limit."""
    return UniqueKeyValidator(
        with_missing_as_null(raw_stores).withColumnsRenamed(STORE_COLUMN_MAPPING),
        keys=["store_id"],
        before={"missing_key": col("store_id").isNull()},
        after={"too_long": too_long(STORE_MAX_LENGTHS)},
    )


def validate_products(raw_products: DataFrame) -> UniqueKeyValidator:
    """Validate products with the same checks as ``validate_stores``, and also reject corrupt records.

    A default sensitivity applies only if the column is absent; nulls in an existing column are preserved.
    """
    defaults = {
        name: lit(label)
        for name, label in DEFAULT_SENSITIVITIES.items()
        if name not in raw_products.columns
    }
    return UniqueKeyValidator(
        with_missing_as_null(raw_products)
        .withColumns(defaults)
        .withColumnsRenamed(PRODUCT_COLUMN_MAPPING),
        keys=["product_id"],
        before={"missing_key": col("product_id").isNull()},
        after={
            "unreadable_field": is_corrupt_record(raw_products),
            "too_long": too_long(PRODUCT_MAX_LENGTHS),
        },
    )


def split_catalog_updates(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split catalogue file records into updates (one per product) and rejected records.

    Each update comes from the latest file with a valid record for the product. If that file has
    conflicting records for the product, it is not updated.
    """
    rules = {
        "unreadable_field": is_corrupt_record(records),
        "missing_key": col("product_id").isNull(),
        "too_long": too_long(PRODUCT_MAX_LENGTHS),
    }
    valid = (
        filter_valid_rows(records, rules)
        .select(*schemas.PRODUCTS.names, "landed_at", "file_path")
        .distinct()
    )
    version = struct("landed_at", "file_path")
    latest_versions = valid.groupBy("product_id").agg(F.max(version).alias("_newest"))
    versioned = join_lookup(
        valid,
        latest_versions,
        ["product_id"],
        spread_by=valid.columns,
        copies=LOW_SALT_FACTOR,
    )
    validator = UniqueKeyValidator(
        versioned.filter(version == col("_newest")).drop("_newest"),
        ["product_id"],
        before={},
        after={},
    )
    invalid = records.withColumn("reason", first_rejection_reason(rules)).dropna(
        subset="reason"
    )
    return validator.accepted.select(*schemas.PRODUCTS.names), union_all(
        [invalid, validator.refused]
    )
