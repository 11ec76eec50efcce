"""Resolve point responses to forecasts, build digests and outlooks, and measure forecast accuracy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode_outer,
    posexplode,
    sqrt,
    struct,
    to_date,
    transform,
    when,
)

from skytill.functions import json_values as json
from skytill.functions import evaluate_once
from skytill.functions.money import exact_mean
from skytill.functions.parsing import parse_timestamp
from skytill.functions.text import format_digest, format_template, format_nullable
from skytill.functions.weather import analysis_band, to_celsius
from skytill.operators.relational import LOW_SALT_FACTOR, join_lookup, last_per_key

MAX_DISPLAYED_PERIODS = 5
# Maps each period column to its source JSON field.
PERIOD_FIELDS = {
    "name": "name",
    "temperature": "temperature",
    "temperature_unit": "temperatureUnit",
    "wind_speed": "windSpeed",
    "wind_direction": "windDirection",
    "detailed_forecast": "detailedForecast",
}
# Digest template and error messages.
PERIOD_BLOCK = (
    "\n{name}:\nTemperature: {temperature}°{temperature_unit}\n"
    "Wind: {wind_speed} {wind_direction}\nForecast: {detailed_forecast}\n"
)
POINT_FAILED_MESSAGE = "Unable to fetch forecast data for this location."
FORECAST_FAILED = "Unable to fetch detailed forecast."

_COORDINATES = ["latitude", "longitude"]
_EMPTY_OBJECT = r"^\s*\{\s*\}"


def extract_forecast_urls(points: DataFrame) -> DataFrame:
    """Return each point response with its ``forecast_url`` and a ``readable`` flag."""
    parsed = json.with_json_document(
        points, "_body", json.successful_body(), "properties: variant"
    )
    return parsed.select(
        "response_id",
        *_COORDINATES,
        (col("_body").isNotNull() & ~col("body").rlike(_EMPTY_OBJECT)).alias(
            "readable"
        ),
        json.json_text("_body.properties", "$.forecast").alias("forecast_url"),
    )


def _with_periods(forecasts: DataFrame) -> DataFrame:
    """Parse ``periods`` from each forecast response, leaving it null for invalid responses."""
    parsed = json.with_json_document(
        forecasts, "_body", json.successful_body(), "properties: variant"
    )
    return parsed.select(
        col("url").alias("forecast_url"),
        col("response_id").alias("forecast_response_id"),
        "fetched_at",
        json.json_array("_body.properties", "$.periods").alias("periods"),
    )


def resolve_forecasts(
    points: DataFrame, forecasts: DataFrame, **extra_cols: Column
) -> DataFrame:
    """Join each point response to the latest forecast for its URL, with the ``outcome`` of the two requests.

    ``extra_cols`` are additional columns computed from that forecast's ``periods``. Only the latest
    response body per URL is parsed, and only once, regardless of how many points share it.
    """
    latest = _with_periods(
        last_per_key(forecasts, ["url"], ["fetched_at", "response_id"])
    ).select(
        "forecast_url",
        "forecast_response_id",
        col("periods").isNotNull().alias("sound"),
        *[value.alias(name) for name, value in extra_cols.items()],
    )
    joined = join_lookup(
        extract_forecast_urls(points),
        latest,
        ["forecast_url"],
        "left",
        spread_by=["response_id"],
        copies=LOW_SALT_FACTOR,
    )
    outcome = (
        when(~col("readable"), "point_failed")
        .when(col("sound"), "ok")
        .otherwise("forecast_failed")
    )
    return joined.select(
        "response_id",
        *_COORDINATES,
        "forecast_url",
        "forecast_response_id",
        outcome.alias("outcome"),
        *extra_cols,
    )


def _period_text_columns(period: Column) -> dict[str, Column]:
    return {
        name: json.json_printed(period, f"$.{key}")
        for name, key in PERIOD_FIELDS.items()
    }


def _daytime_celsius(period: Column) -> Column:
    """Return a daytime period's temperature in Celsius, or null at night or if the value or unit is invalid."""
    celsius = to_celsius(
        json.json_number(period, "$.temperature"),
        json.json_printed(period, "$.temperatureUnit"),
    )
    return when(json.json_is_true(period, "$.isDaytime"), celsius)


def summarize_forecasts(
    points: DataFrame, forecasts: DataFrame, max_periods: int = MAX_DISPLAYED_PERIODS
) -> DataFrame:
    """Build a text ``digest`` per point response, listing its upcoming periods or stating which request failed."""

    def format_period(period: Column) -> Column:
        return format_template(
            PERIOD_BLOCK,
            **{
                name: format_nullable(text)
                for name, text in _period_text_columns(period).items()
            },
        )

    resolved = resolve_forecasts(
        points,
        forecasts,
        blocks=format_digest(F.slice("periods", 1, max_periods), format_period),
    )
    outcome = col("outcome")
    digest = when(outcome == "ok", col("blocks")).when(
        outcome == "point_failed", POINT_FAILED_MESSAGE
    )
    return resolved.select(
        "response_id", *_COORDINATES, digest.otherwise(FORECAST_FAILED).alias("digest")
    )


def forecast_periods(
    points: DataFrame, forecasts: DataFrame, max_periods: int = MAX_DISPLAYED_PERIODS
) -> DataFrame:
    """Explode each point response's upcoming periods into rows of text fields with a 1-based ``position``."""

    def to_period_struct(period: Column) -> Column:
        return struct(
            *[text.alias(name) for name, text in _period_text_columns(period).items()]
        )

    resolved = resolve_forecasts(
        points,
        forecasts,
        shown=transform(F.slice("periods", 1, max_periods), to_period_struct),
    )
    periods = resolved.select(
        "response_id", posexplode(when(col("outcome") == "ok", col("shown")))
    )
    return periods.select("response_id", (col("pos") + 1).alias("position"), "col.*")


def forecast_accuracy(
    points: DataFrame, forecasts: DataFrame, locations: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute bias, MAE and RMSE of daytime forecasts against the observed maximum, by lead time in days."""
    forecast_urls = (
        extract_forecast_urls(points)
        .select(*_COORDINATES, "forecast_url")
        .dropna(subset="forecast_url")
        .distinct()
    )
    cities = locations.select(*_COORDINATES, "city")
    city_urls = join_lookup(
        forecast_urls,
        cities,
        _COORDINATES,
        spread_by=["forecast_url"],
        copies=LOW_SALT_FACTOR,
    )

    period = col("period")
    forecast_date = to_date(
        parse_timestamp(json.json_printed(period, "$.startTime"), "T")
    )
    prediction = struct(
        forecast_date.alias("date"), _daytime_celsius(period).alias("predicted")
    )
    predictions = (
        _with_periods(forecasts)
        .select("forecast_url", "fetched_at", explode_outer("periods").alias("period"))
        .withColumn("prediction", evaluate_once(prediction))
        .select("forecast_url", "fetched_at", "prediction.*")
        .dropna(subset=["date", "predicted"])
        .groupBy(
            "forecast_url",
            "date",
            datediff("date", to_date("fetched_at")).alias("lead_days"),
            "predicted",
        )
        .agg(count("*").alias("periods"))
    )
    city_predictions = join_lookup(
        predictions,
        city_urls.select("forecast_url", "city"),
        ["forecast_url"],
        spread_by=["date", "lead_days"],
    )
    observed = weather.select("date", "city", "temperature_max").dropna()
    joined = join_lookup(
        city_predictions,
        observed,
        ["date", "city"],
        spread_by=["forecast_url"],
        copies=LOW_SALT_FACTOR,
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("periods")) / F.sum("periods")

    error = col("predicted") - col("temperature_max")
    return joined.groupBy("lead_days").agg(
        F.sum("periods").alias("periods"),
        weighted_mean(error).alias("bias"),
        weighted_mean(F.abs(error)).alias("mae"),
        sqrt(weighted_mean(error * error)).alias("rmse"),
    )


def city_outlooks(
    points: DataFrame, forecasts: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the daytime temperatures from the upcoming periods of each city's latest valid forecast."""

    def to_outlook_struct(period: Column) -> Column:
        name = json.json_printed(period, "$.name")
        return struct(
            name.alias("period_name"), _daytime_celsius(period).alias("temperature_c")
        )

    resolved = resolve_forecasts(
        points,
        forecasts,
        outlook=transform(
            F.slice("periods", 1, MAX_DISPLAYED_PERIODS), to_outlook_struct
        ),
    )
    valid = resolved.filter(col("outcome") == "ok").select(
        *_COORDINATES, "response_id", "outlook"
    )
    latest = last_per_key(valid, _COORDINATES, ["response_id"])
    return (
        join_lookup(
            locations, latest, _COORDINATES, spread_by=["city"], copies=LOW_SALT_FACTOR
        )
        .select("city", posexplode("outlook"))
        .select("city", (col("pos") + 1).alias("position"), "col.*")
        .filter(col("temperature_c").isNotNull())
    )


def sales_outlook(
    outlooks: DataFrame, stores: DataFrame, store_days: DataFrame
) -> DataFrame:
    """Estimate sales per store and forecast period as the store's historical mean for that temperature band."""
    history = (
        store_days.withColumn("band", analysis_band())
        .dropna(subset="band")
        .groupBy("store_id", "band")
        .agg(
            count("*").alias("history_days"),
            exact_mean("daily_sales").alias("expected_sales"),
        )
    )
    store_cities = stores.select("store_id", col("location").alias("city"))
    return (
        join_lookup(
            store_cities,
            outlooks,
            ["city"],
            spread_by=["store_id"],
            copies=LOW_SALT_FACTOR,
        )
        .withColumn("band", analysis_band("temperature_c"))
        .join(history, ["store_id", "band"], "left")
        .fillna({"history_days": 0})
        .select(
            "store_id",
            "position",
            "period_name",
            "temperature_c",
            "history_days",
            "expected_sales",
        )
    )
