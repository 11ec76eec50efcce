"""Transform raw weather alert responses into digests, histories, changes and sales impact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count,
    create_map,
    date_from_unix_date,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    is_variant_null,
    least,
    lit,
    map_contains_key,
    map_from_entries,
    map_keys,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_date,
    transform,
    unix_date,
    when,
)

from skytill import schemas
from skytill.functions.json_values import (
    json_array,
    json_at,
    json_printed,
    json_text,
    successful_body,
    with_json_document,
)
from skytill.functions.money import (
    exact_sum,
    mean_fraction,
    mean_value,
    percentage,
    sum_of_means,
)
from skytill.functions.parsing import parse_timestamp
from skytill.functions.text import format_digest, format_template, format_nullable
from skytill.operators.ordering import add_row_number
from skytill.operators.relational import LOW_SALT_FACTOR, join_lookup
from skytill.session import materialize

# Maps each alert column to its source JSON property and the default used when that property is absent.
ALERT_FIELDS = {
    "event": ("event", "Unknown"),
    "area": ("areaDesc", "Unknown"),
    "severity": ("severity", "Unknown"),
    "description": ("description", "No description available"),
    "instruction": ("instruction", "No specific instructions provided"),
}
# Digest template and fallback messages.
ALERT_BLOCK = "\nEvent: {event}\nArea: {area}\nSeverity: {severity}\nDescription: {description}\nInstructions: {instruction}\n"
ALERTS_FAILED_MESSAGE = "Unable to fetch alerts or no alerts found."
NO_ALERTS_MESSAGE = "No active alerts for this state."


def _with_features(responses: DataFrame) -> DataFrame:
    """Extract ``features`` from the JSON body of each successful response."""
    parsed = with_json_document(
        responses, "_body", successful_body(), "features: variant"
    )
    return parsed.select("response_id", "state_code", "fetched_at", "_body.features")


def _alert_field(feature: Column, name: str) -> Column:
    key, default = ALERT_FIELDS[name]
    path = f"$.properties.{key}"
    return when(json_at(feature, path).isNull(), default).otherwise(
        json_printed(feature, path)
    )


def _alert_id(feature: Column) -> Column:
    return json_text(feature, "$.properties.id")


def alert_digests(responses: DataFrame) -> DataFrame:
    """Build a readable ``digest`` per response: its alerts in order, or a message saying why there are none."""
    features = json_array("features")
    blocks = format_digest(
        features,
        lambda feature: format_template(
            ALERT_BLOCK,
            **{n: format_nullable(_alert_field(feature, n)) for n in ALERT_FIELDS},
        ),
    )
    digest = when(
        is_variant_null("features") | (size(features) == 0), NO_ALERTS_MESSAGE
    ).otherwise(blocks)
    return _with_features(responses).select(
        "response_id",
        "state_code",
        coalesce(digest, lit(ALERTS_FAILED_MESSAGE)).alias("digest"),
    )


def explode_alerts(responses: DataFrame) -> DataFrame:
    """Return one row per alert in each response, including duplicates, with its 1-based ``position``."""
    exploded = _with_features(responses).select(
        "*", posexplode(json_array("features")).alias("index", "feature")
    )
    fields = [_alert_field(col("feature"), name).alias(name) for name in ALERT_FIELDS]
    return exploded.select(
        "response_id", "state_code", (col("index") + 1).alias("position"), *fields
    )


def _with_deduplicated_alerts(responses: DataFrame) -> DataFrame:
    """Filter to responses with a features array and add ``alerts``, keeping the last feature per alert id."""

    def to_sort_key(feature: Column, index: Column) -> Column:
        return struct(_alert_id(feature).alias("id"), index.alias("index"))

    def is_last_occurrence(entry: Column, position: Column) -> Column:
        return entry["id"].isNotNull() & ~entry["id"].eqNullSafe(
            get("by_id", position + 1)["id"]
        )

    alerts = transform(
        F.filter("by_id", is_last_occurrence),
        lambda entry: get("listed", entry["index"]),
    )
    return (
        _with_features(responses)
        .filter(json_array("features").isNotNull())
        .withColumn("listed", json_array("features"))
        .withColumn("by_id", sort_array(transform("listed", to_sort_key)))
        .select("response_id", "state_code", "fetched_at", alerts.alias("alerts"))
    )


def alert_history(responses: DataFrame) -> DataFrame:
    """Return the first and last seen times, response count and latest attributes per state and alert."""
    alert = col("alert")
    attributes = struct(
        *[_alert_field(alert, name).alias(name) for name in ("event", "severity")],
        *[
            parse_timestamp(json_printed(alert, f"$.properties.{name}"), "T").alias(
                name
            )
            for name in ("onset", "expires")
        ],
    )
    # An inner explode would make Spark evaluate the array twice, as it first filters out empty arrays.
    exploded = (
        _with_deduplicated_alerts(responses)
        .withColumn("alert", explode_outer("alerts"))
        .filter(alert.isNotNull())
    )
    history = (
        exploded.withColumns({"alert_id": _alert_id(alert), "state": attributes})
        .groupBy("state_code", "alert_id")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            count("*").alias("responses"),
            max_by("state", struct("fetched_at", "response_id")).alias("state"),
        )
    )
    return history.select("*", "state.*").drop("state")


def alert_snapshots(responses: DataFrame) -> DataFrame:
    """Return each parseable response with ``severities``, a map from alert id to its last listed severity."""
    entries = transform(
        "alerts",
        lambda alert: struct(_alert_id(alert), _alert_field(alert, "severity")),
    )
    columns = {"severities": map_from_entries(entries), "date": to_date("fetched_at")}
    return (
        _with_deduplicated_alerts(responses)
        .withColumns(columns)
        .select(*schemas.ALERT_SNAPSHOTS.names)
    )


def alert_changes(snapshots: DataFrame) -> DataFrame:
    """Return the alerts that are ``new``, ``changed`` or ``ended`` since their state's previous snapshot.

    There are few states, each with a growing snapshot history, so a window per state would not scale.
    Instead, each snapshot gets a global row number and is self-joined to the preceding row.
    """
    numbered = add_row_number(
        snapshots, ["state_code", "fetched_at", "response_id"], "number"
    )
    previous_df = numbered.select(
        "state_code",
        (col("number") + 1).alias("number"),
        col("severities").alias("before"),
    )
    current = col("severities")
    previous = col("before")
    alert_id = col("alert_id")
    change_type = (
        when(~map_contains_key(previous, alert_id), "new")
        .when(~map_contains_key(current, alert_id), "ended")
        .when(~current[alert_id].eqNullSafe(previous[alert_id]), "changed")
    )
    severity = when(map_contains_key(current, alert_id), current[alert_id]).otherwise(
        previous[alert_id]
    )
    return (
        numbered.join(previous_df, ["state_code", "number"], "left")
        .withColumn(
            "before", coalesce(previous, create_map().cast("map<string, string>"))
        )
        .withColumn(
            "alert_id", explode(array_union(map_keys(current), map_keys(previous)))
        )
        .withColumns({"change_type": change_type, "severity": severity})
        .dropna(subset="change_type")
        .select(*schemas.ALERT_CHANGES.names)
    )


def sales_under_alerts(
    store_days: DataFrame, history: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compare mean store-day sales during each alert event type with the same stores' alert-free days."""
    states = locations.select(col("city").alias("location"), "state_code")
    sales = materialize(
        join_lookup(
            store_days, states, ["location"], spread_by=["store_id", "date"]
        ).select("store_id", "date", "state_code", "daily_sales")
    )
    alert_days = materialize(_alert_days(history, sales))

    join_keys = ["state_code", "date"]
    alert_flags = alert_days.select(*join_keys, lit(True).alias("alerted")).distinct()
    non_alert_sales = when(col("alerted").isNull(), col("daily_sales"))
    # The window partition is bounded: a store has at most one row per calendar day.
    baseline = mean_value(
        mean_fraction(non_alert_sales, over=Window.partitionBy("store_id"))
    )
    alert_sales_df = (
        join_lookup(sales, alert_flags, join_keys, "left", spread_by=["store_id"])
        .withColumn("baseline", baseline)
        .dropna(subset=["alerted", "baseline"])
    )
    totals = alert_sales_df.groupBy(*join_keys).agg(
        count("*").alias("store_days"),
        exact_sum("daily_sales").alias("sales"),
        F.sum("baseline").alias("baseline"),
    )
    means = (
        join_lookup(
            alert_days, totals, join_keys, spread_by=["event"], copies=LOW_SALT_FACTOR
        )
        .groupBy("event")
        .agg(
            F.sum("store_days").alias("store_days"),
            (exact_sum("sales") / F.sum("store_days")).alias("average_sales"),
            (sum_of_means("baseline") / F.sum("store_days")).alias("baseline_sales"),
        )
    )
    change_pct = percentage(
        col("average_sales") - col("baseline_sales"), col("baseline_sales")
    )
    return means.withColumn("change_pct", change_pct)


def _alert_days(history: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the distinct (state, event, date) rows with an active alert, clipped to the sales date range."""
    min_day, max_day = (
        day or 0
        for day in sales.agg(unix_date(F.min("date")), unix_date(F.max("date"))).first()
    )
    start = greatest(to_date("onset"), date_from_unix_date(lit(min_day)))
    end = least(
        to_date(col("expires") - expr("INTERVAL 1 MICROSECOND")),
        date_from_unix_date(lit(max_day)),
    )
    date_ranges = (
        history.filter(
            col("event").isNotNull() & (col("onset") < col("expires")) & (start <= end)
        )
        .select("state_code", "event", start.alias("start"), end.alias("end"))
        .distinct()
    )
    return date_ranges.select(
        "state_code", "event", explode(sequence("start", "end")).alias("date")
    ).distinct()
