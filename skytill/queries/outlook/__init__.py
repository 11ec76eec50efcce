"""Weather alerts, forecasts and their impact on sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytill.operators import alerts, forecasts
from skytill.plans.sales_data import SalesData
from skytill.sources.inputs import RawInputs


def alert_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Format each alert response as a readable digest, or a message explaining why none is available."""
    return alerts.alert_digests(RawInputs(spark, folder).alert_responses)


def flatten_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each alert response into one row per alert."""
    return alerts.explode_alerts(RawInputs(spark, folder).alert_responses)


def alert_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per alert with its observation times and latest state."""
    return alerts.alert_history(RawInputs(spark, folder).alert_responses)


def sales_under_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sales on days with each alert type against the same stores' alert-free days."""
    data = SalesData(spark, folder)
    history = alerts.alert_history(data.inputs.alert_responses)
    return alerts.sales_under_alerts(data.store_days, history, data.inputs.locations)


def resolve_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Join each point response to its forecast response, distinguishing point failures from forecast failures."""
    inputs = RawInputs(spark, folder)
    return forecasts.resolve_forecasts(
        inputs.point_responses, inputs.forecast_responses
    )


def forecast_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Format each point's next five forecast periods as a readable digest, or report which step failed."""
    inputs = RawInputs(spark, folder)
    return forecasts.summarize_forecasts(
        inputs.point_responses, inputs.forecast_responses
    )


def forecast_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each point's next five forecast periods, one row per period."""
    inputs = RawInputs(spark, folder)
    return forecasts.forecast_periods(inputs.point_responses, inputs.forecast_responses)


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daytime forecast error against the observed maximum temperature, by lead time in days."""
    data = SalesData(spark, folder)
    inputs = data.inputs
    return forecasts.forecast_accuracy(
        inputs.point_responses,
        inputs.forecast_responses,
        inputs.locations,
        data.weather,
    )


def sales_outlook_from_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each store's upcoming daily sales from its historical sales in the forecast temperature band."""
    data = SalesData(spark, folder)
    inputs = data.inputs
    outlooks = forecasts.city_outlooks(
        inputs.point_responses, inputs.forecast_responses, inputs.locations
    )
    return forecasts.sales_outlook(outlooks, data.stores, data.store_days)
