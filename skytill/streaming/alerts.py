"""Micro-batch handler for alert API responses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lag

from skytill.functions.days import is_in_dates, collect_distinct_dates
from skytill.operators.alerts import alert_changes, alert_snapshots
from skytill.session import cached, run_concurrently
from skytill.sources.warehouse import Warehouse


def log_alert_changes(
    warehouse: Warehouse, responses: DataFrame, tag: str
) -> list[dt.date]:
    """Upsert a batch of snapshots, update the change log, and return the rewritten dates.

    A late snapshot also changes the baseline for the next snapshot with the same state code. The
    log is rewritten for the dates of both, looking back only to the preceding snapshot dates.
    """
    snapshots = warehouse.alert_snapshots
    date_index = warehouse.snapshot_days
    with cached(alert_snapshots(responses)) as incoming_df:
        batch_days = collect_distinct_dates(incoming_df)
        run_concurrently(
            warehouse.spark,
            lambda: snapshots.upsert(incoming_df, ["response_id"], tag),
            lambda: date_index.upsert(
                incoming_df.select(*date_index.schema.names).distinct(),
                date_index.schema.names,
                tag,
            ),
        )

    # The index has at most one row per state code and date.
    state_window = Window.partitionBy("state_code").orderBy("date")
    date_pairs = date_index.read().withColumn(
        "previous", lag("date").over(state_window)
    )
    affected_days = sorted(
        {
            *batch_days,
            *collect_distinct_dates(
                date_pairs.filter(is_in_dates("previous", batch_days))
            ),
        }
    )
    lookback_days = collect_distinct_dates(
        date_pairs.filter(is_in_dates("date", affected_days)), "previous"
    )

    changes = alert_changes(snapshots.read([*affected_days, *lookback_days]))
    warehouse.alert_changes.replace_days(
        changes.filter(is_in_dates("date", affected_days)), affected_days
    )
    return affected_days
