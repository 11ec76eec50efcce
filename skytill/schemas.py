"""Explicit schemas for the raw inputs and warehouse tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


MEASURES = ("temperature_max", "temperature_min", "rain_sum", "precipitation_hours")
SENSITIVITIES = ("temperature_sensitivity", "rainfall_sensitivity")

_MEASURES = schema(**dict.fromkeys(MEASURES, DOUBLE))
_SENSITIVITIES = schema(**dict.fromkeys(SENSITIVITIES, TEXT))
_ANSWER = schema(fetched_at=TIME, http_status=INT, body=TEXT)

# Raw inputs.
LOCATIONS = schema(
    city=TEXT, latitude=DOUBLE, longitude=DOUBLE, region=TEXT, state_code=TEXT
)
RAW_STORES = schema(
    store_id=LONG,
    store_name=TEXT,
    city=TEXT,
    country=TEXT,
    number_of_employees=TEXT,
    zip_code=TEXT,
)
RAW_PRODUCTS = schema(
    schema(product_id=LONG, description_en=TEXT, category=TEXT, production_cost=DOUBLE),
    _SENSITIVITIES,
)
INVOICE_LINES = schema(
    invoice_id=TEXT,
    sold_at=TEXT,
    store_id=LONG,
    product_id=LONG,
    quantity=INT,
    line_total=DecimalType(12, 2),
    customer_id=LONG,
)
WEATHER_FILE_ROWS = schema(schema(weather_date=DATE, city=TEXT, region=TEXT), _MEASURES)
WEATHER_RECORDS = schema(schema(file_date=DATE, written_at=TIME), WEATHER_FILE_ROWS)
WEATHER_RESPONSES = schema(
    schema(response_id=LONG, city=TEXT, request_date=DATE), _ANSWER
)
ALERT_RESPONSES = schema(schema(response_id=LONG, state_code=TEXT), _ANSWER)
POINT_RESPONSES = schema(
    schema(response_id=LONG, latitude=DOUBLE, longitude=DOUBLE), _ANSWER
)
FORECAST_RESPONSES = schema(schema(response_id=LONG, url=TEXT), _ANSWER)
LANDED_FILES = schema(file_path=TEXT, landed_at=TIME, file_text=TEXT)
STORE_PERIODS = schema(store_id=LONG, opened_on=DATE, closed_on=DATE)

# Warehouse tables.
STORES = schema(
    store_id=LONG,
    store_name=TEXT,
    location=TEXT,
    region=TEXT,
    size=TEXT,
    opening_date=TEXT,
)
PRODUCTS = schema(
    schema(product_id=LONG, product_name=TEXT, category=TEXT, price=DOUBLE),
    _SENSITIVITIES,
)
TRANSACTIONS = schema(
    transaction_id=TEXT,
    date=DATE,
    store_id=LONG,
    product_id=LONG,
    quantity=LONG,
    total_amount=DOUBLE,
    customer_id=LONG,
)
TIMED_TRANSACTIONS = schema(TRANSACTIONS, sold_at=TIME)
WEATHER = schema(schema(date=DATE, city=TEXT, region=TEXT), _MEASURES)
REFUSED_WEATHER = schema(WEATHER_FILE_ROWS, raw_values=TEXT, reason=TEXT, date=DATE)
UNREADABLE_FILES = schema(LANDED_FILES, file_date=DATE)
SALES_FACT = schema(
    schema(date=DATE, store_id=LONG, location=TEXT, region=TEXT, store_size=TEXT),
    schema(
        product_id=LONG,
        product_name=TEXT,
        category=TEXT,
        quantity=LONG,
        total_sales=DOUBLE,
    ),
    _MEASURES,
    is_rainy=BOOLEAN,
)
WEATHER_ATTEMPTS = schema(WEATHER_RESPONSES, url=TEXT, attempt=INT)
DAILY_WEATHER_FILES = schema(schema(file_date=DATE), WEATHER)
COLLECTED_WEATHER = schema(
    DAILY_WEATHER_FILES, city_slug=TEXT, fetched_at=TIME, response_id=LONG
)
STORE_DAYS = schema(
    schema(store_id=LONG, location=TEXT, region=TEXT, store_size=TEXT, date=DATE),
    schema(
        is_rainy=BOOLEAN, temperature_max=DOUBLE, daily_sales=DOUBLE, daily_units=LONG
    ),
)
PRODUCT_DAYS = schema(
    schema(product_id=LONG, product_name=TEXT, category=TEXT),
    _SENSITIVITIES,
    schema(
        date=DATE,
        is_rainy=BOOLEAN,
        temperature_max=DOUBLE,
        total_quantity=LONG,
        total_sales=DOUBLE,
    ),
)
STORE_HOURS = schema(
    store_id=LONG,
    hour_start=TIME,
    is_rainy=BOOLEAN,
    line_count=LONG,
    quantity=LONG,
    total_sales=DOUBLE,
    date=DATE,
)
CUSTOMER_SKETCHES = schema(
    date=DATE, region=TEXT, is_rainy=BOOLEAN, sketch=BinaryType()
)
_SNAPSHOT_KEY = schema(response_id=LONG, state_code=TEXT, fetched_at=TIME)
ALERT_SNAPSHOTS = schema(_SNAPSHOT_KEY, severities=MapType(TEXT, TEXT), date=DATE)
SNAPSHOT_DAYS = schema(state_code=TEXT, date=DATE)
ALERT_CHANGES = schema(
    _SNAPSHOT_KEY, alert_id=TEXT, change_type=TEXT, severity=TEXT, date=DATE
)

# Entries of the findings documents.
_RAIN_NUMBERS = schema(
    change_pct=DOUBLE,
    average_sales_no_rain=DOUBLE,
    average_sales_with_rain=DOUBLE,
    note=TEXT,
)
REGION_FINDING = schema(schema(region=TEXT, impact=TEXT), _RAIN_NUMBERS)
SIZE_FINDING = schema(
    schema(store_size=TEXT, rainy_days_impact=TEXT),
    _RAIN_NUMBERS,
    best_temperature_range=TEXT,
    worst_temperature_range=TEXT,
)
TEMPERATURE_FINDING = schema(
    rank=INT,
    product=TEXT,
    best_temperature=TEXT,
    worst_temperature=TEXT,
    sales_difference_percentage=TEXT,
)
RAINFALL_FINDING = schema(
    product=TEXT,
    performs_better_on=TEXT,
    change_pct=DOUBLE,
    sales_difference_percentage=TEXT,
)
CONCLUSION = schema(title=TEXT, content=TEXT)
