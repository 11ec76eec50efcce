"""Join sales to store, product and weather data at each grain used by the analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    make_dt_interval,
    minute,
    second,
    struct,
    to_date,
    when,
)

from skytill import schemas
from skytill.functions.days import is_in_dates, date_array, collect_distinct_dates
from skytill.functions.money import exact_sum, sum_or_zero
from skytill.functions.weather import is_rainy
from skytill.operators.relational import LOW_SALT_FACTOR, fits_broadcast, join_lookup
from skytill.operators.sampling import Sample
from skytill.operators.tiles import TILE, TileGrid, choose_tile_grid

STORE_COLUMNS = ["location", "region", "store_size"]
WEATHER_COLUMNS = [*schemas.MEASURES, "is_rainy"]
_WEATHER_GROUP_COLUMNS = ["date", "is_rainy", "temperature_max"]
_STORE_DAY_COLUMN_MAPPING = {"total_sales": "daily_sales", "quantity": "daily_units"}


def daily_sales(transactions: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate ``quantity`` and ``total_sales`` by date, store and ``extra_keys``."""
    return transactions.groupBy("date", "store_id", *extra_keys).agg(
        sum_or_zero("quantity").alias("quantity"),
        exact_sum("total_amount").alias("total_sales"),
    )


def weather_by_location(weather: DataFrame) -> DataFrame:
    """Return weather keyed by ``date`` and ``location`` for joining to sales, with the derived rain flag."""
    return weather.select(
        "date",
        col("city").alias("location"),
        *schemas.MEASURES,
        is_rainy().alias("is_rainy"),
    )


def with_weather(
    sales: DataFrame, weather: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Left-join weather on ``date`` and ``location``; unmatched rows get null weather columns.

    ``extra_keys`` names the columns that identify a row within a store and date.
    """
    return join_lookup(
        sales,
        weather_by_location(weather),
        ["date", "location"],
        "left",
        spread_by=["store_id", *extra_keys],
        copies=LOW_SALT_FACTOR,
    )


def with_store_and_weather(
    sales: DataFrame,
    stores: DataFrame,
    weather: DataFrame,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Enrich sales with the store's location, region, size and weather.

    With ``extra_keys``, sales rows far outnumber store-days, so they are shuffled at most once: if the
    store dimension is too large to broadcast, it is pre-joined with weather and then joined to sales.
    """
    store_attrs = _store_attributes(stores)
    if not extra_keys or fits_broadcast(store_attrs):
        return with_weather(
            join_lookup(sales, store_attrs, ["store_id"], spread_by=["date"]),
            weather,
            extra_keys,
        )

    # Each store gets one row per weather date, plus a null-date fallback row for all other dates.
    weather_dates = collect_distinct_dates(weather)
    store_weather = with_weather(
        store_attrs.withColumn("date", explode(date_array([*weather_dates, None]))),
        weather,
    )
    store_weather = store_weather.withColumn("_day", array("date")).drop("date")
    keyed_sales = sales.withColumn(
        "_day", array(when(is_in_dates("date", weather_dates), col("date")))
    )
    return join_lookup(
        keyed_sales,
        store_weather,
        ["_day", "store_id"],
        spread_by=["date", *extra_keys],
        copies=LOW_SALT_FACTOR,
    ).drop("_day")


def _store_attributes(stores: DataFrame) -> DataFrame:
    return stores.select(
        "store_id", "location", "region", col("size").alias("store_size")
    )


def _tiled_sales(grid: TileGrid, transactions: DataFrame) -> DataFrame:
    return daily_sales(grid.deal(transactions), "product_id", TILE)


def _with_tiled_weather(
    grid: TileGrid, sales: DataFrame, weather: DataFrame
) -> DataFrame:
    return grid.join(sales, weather_by_location(weather), ["location", "date"], "left")


def _with_tiled_store_and_weather(
    grid: TileGrid, sales: DataFrame, stores: DataFrame, weather: DataFrame
) -> DataFrame:
    return _with_tiled_weather(
        grid, grid.join(sales, _store_attributes(stores), ["store_id"]), weather
    )


def unnamed_fact(
    transactions: DataFrame,
    stores: DataFrame,
    weather: DataFrame,
    sample: Sample | None = None,
) -> DataFrame:
    """Build fact rows without product name and category, aggregating sales before any join.

    A ``sample`` of the sales enables tiled execution, which needs only one shuffle.
    """
    if grid := choose_tile_grid(sample, stores, weather):
        return _with_tiled_store_and_weather(
            grid, _tiled_sales(grid, transactions), stores, weather
        ).drop(TILE)
    return with_store_and_weather(
        daily_sales(transactions, "product_id"), stores, weather, ["product_id"]
    )


def sales_fact(
    transactions: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    weather: DataFrame,
    sample: Sample | None = None,
) -> DataFrame:
    """Build one fact row per date, store and product, with store attributes, product attributes and weather.

    A ``sample`` of the sales enables tiled execution, which needs only one shuffle. Tiled output keeps
    its ``TILE`` column, which tells the table it can write the rows without repartitioning.
    """
    product_attrs = products.select("product_id", "product_name", "category")
    if grid := choose_tile_grid(sample, stores, product_attrs, weather):
        product_sales = grid.join(
            _tiled_sales(grid, transactions), product_attrs, ["product_id"]
        )
        return _with_tiled_store_and_weather(
            grid, product_sales, stores, weather
        ).select(*schemas.SALES_FACT.names, TILE)
    base_fact = unnamed_fact(transactions, stores, weather)
    return join_lookup(
        base_fact, product_attrs, ["product_id"], spread_by=["date", "store_id"]
    ).select(*schemas.SALES_FACT.names)


def store_days(
    transactions: DataFrame, stores: DataFrame, weather: DataFrame
) -> DataFrame:
    """Build one row per store and date directly from transactions, skipping the product grain."""
    return with_store_and_weather(
        daily_sales(transactions), stores, weather
    ).withColumnsRenamed(_STORE_DAY_COLUMN_MAPPING)


def store_days_from_fact(fact: DataFrame) -> DataFrame:
    """Roll up an existing fact table to the same rows as ``store_days``."""
    totals = fact.groupBy("date", "store_id", *STORE_COLUMNS, *WEATHER_COLUMNS).agg(
        sum_or_zero("quantity").alias("quantity"),
        exact_sum("total_sales").alias("total_sales"),
    )
    return totals.withColumnsRenamed(_STORE_DAY_COLUMN_MAPPING)


def category_days(
    transactions: DataFrame, stores: DataFrame, products: DataFrame, weather: DataFrame
) -> DataFrame:
    """Build one row per store, date and product category."""
    categories = products.select("product_id", "category")
    sales = join_lookup(
        transactions, categories, ["product_id"], spread_by=["transaction_id"]
    )
    return with_store_and_weather(
        daily_sales(sales, "category"), stores, weather, ["category"]
    )


def product_totals(sales: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum units and sales by product, date, weather conditions and ``extra_keys``, from fact grain or finer."""
    return sales.groupBy("product_id", *_WEATHER_GROUP_COLUMNS, *extra_keys).agg(
        sum_or_zero("quantity").alias("total_quantity"),
        exact_sum("total_sales").alias("total_sales"),
    )


def product_days(
    sales: DataFrame, products: DataFrame, sample: Sample | None = None
) -> DataFrame:
    """Enrich ``product_totals`` with product name, category and sensitivities; ``sample`` enables tiled execution."""
    product_attrs = products.select(
        "product_id", "product_name", "category", *schemas.SENSITIVITIES
    )
    if grid := choose_tile_grid(sample, product_attrs):
        enriched = grid.join(
            product_totals(grid.deal(sales), TILE), product_attrs, ["product_id"]
        )
    else:
        enriched = join_lookup(
            product_totals(sales),
            product_attrs,
            ["product_id"],
            spread_by=_WEATHER_GROUP_COLUMNS,
        )
    return enriched.select(*schemas.PRODUCT_DAYS.names)


def hourly_sales(accepted_lines: DataFrame) -> DataFrame:
    """Aggregate sales by store and wall-clock hour, counting all accepted lines, including conflicting ones."""
    sold_at = col("sold_at")
    # Avoid date_trunc: it converts through the session time zone and would shift hours that fall in a DST gap.
    hour_start = sold_at - make_dt_interval(mins=minute(sold_at), secs=second(sold_at))
    hourly_cols = {
        "hour_start": hour_start,
        "line_count": lit(1),
        "total_sales": col("total_amount"),
    }
    return merge_hourly_sales(accepted_lines.withColumns(hourly_cols))


def merge_hourly_sales(partial_totals: DataFrame) -> DataFrame:
    """Merge partial sales aggregates into one row per store and hour."""
    totals = partial_totals.groupBy("store_id", "hour_start").agg(
        sum_or_zero("line_count").alias("line_count"),
        sum_or_zero("quantity").alias("quantity"),
        exact_sum("total_sales").alias("total_sales"),
    )
    return totals.withColumn("date", to_date("hour_start"))


def city_days(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate ``store_days`` and ``total_sales`` by date and ``city``."""
    cities = stores.select("store_id", col("location").alias("city")).dropna(
        subset="city"
    )
    sales_with_city = join_lookup(
        daily_sales(transactions), cities, ["store_id"], spread_by=["date"]
    )
    return sales_with_city.groupBy("date", "city").agg(
        count("*").alias("store_days"), exact_sum("total_sales").alias("total_sales")
    )


def find_stale_city_days(fact: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the dates and locations where the fact table's weather differs from the weather table."""
    weather_struct = struct(*WEATHER_COLUMNS)
    stored = fact.select("date", "location", *WEATHER_COLUMNS).distinct()
    current = weather_by_location(weather)
    joined = stored.select("date", "location", weather_struct.alias("stored")).join(
        current if fits_broadcast(current) else current.hint("merge"),
        ["date", "location"],
        "left",
    )
    return joined.filter(col("stored") != weather_struct).select("date", "location")


def with_current_weather(
    fact: DataFrame, weather: DataFrame, sample: Sample | None = None
) -> DataFrame:
    """Refresh the weather columns of fact rows, preserving keys and sales. See ``sales_fact`` for ``sample``."""
    sales = fact.drop(*WEATHER_COLUMNS)
    if grid := choose_tile_grid(sample, weather):
        return _with_tiled_weather(grid, grid.deal(sales), weather).select(
            *schemas.SALES_FACT.names, TILE
        )
    return with_weather(sales, weather, ["product_id"]).select(
        *schemas.SALES_FACT.names
    )
