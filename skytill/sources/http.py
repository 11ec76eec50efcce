"""Fetch URLs in parallel on the executors using a pluggable transport."""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number
from pyspark.sql.pandas.types import to_arrow_schema

from skytill import schemas
from skytill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Takes a URL and a timeout in seconds; returns the status and body, or raises if there is no response.
Transport = Callable[[str, float], tuple[int, str | None]]
# Takes requests and a 1-based attempt number; returns each request with an ``http_status`` and a
# ``body``, both null after a timeout.
BulkTransport = Callable[[DataFrame, int], DataFrame]

RESPONSE_SCHEMA = schemas.schema(
    fetched_at=schemas.TIME,
    http_status=schemas.INT,
    body=schemas.TEXT,
    attempt=schemas.INT,
    error=schemas.TEXT,
)
_ARROW_RESPONSE_SCHEMA = to_arrow_schema(RESPONSE_SCHEMA)
# Status codes for transient failures, where a retry may succeed.
_RETRYABLE_STATUSES = frozenset({408, 429, 500, 502, 503, 504})


@dataclass(frozen=True)
class FetchPolicy:
    """Timeout, retry and concurrency settings. At most ``tasks * threads`` requests run concurrently."""

    timeout_seconds: float = 30.0
    attempts: int = 4
    backoff_seconds: float = 1.0
    tasks: int = 8
    threads: int = 4


def urllib_transport(url: str, timeout_seconds: float) -> tuple[int, str | None]:
    """Fetch a URL with ``urllib``. URLs can come from earlier responses, so only HTTP(S) is allowed."""
    if not url.startswith(("https://", "http://")):
        raise ValueError(f"Not an HTTP address: {url}")
    headers = {
        "User-Agent": "skytill",
        "Accept": "application/geo+json, application/json",
    }
    try:
        response = urllib.request.urlopen(
            urllib.request.Request(url, headers=headers), timeout=timeout_seconds
        )
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


def fetch(
    requests_df: DataFrame, transport: Transport, policy: FetchPolicy
) -> DataFrame:
    """Fetch each ``url`` and return one row per attempt: the request columns, then ``RESPONSE_SCHEMA``.

    Every evaluation of the result resends the requests, so write it to storage before using it.
    """
    repartitioned_df = requests_df.repartition(policy.tasks, "url")
    return repartitioned_df.mapInArrow(
        partial(_fetch_batches, transport, policy),
        schemas.schema(requests_df.schema, RESPONSE_SCHEMA),
    )


def to_bulk_transport(
    transport: Transport = urllib_transport, policy: FetchPolicy = FetchPolicy()
) -> BulkTransport:
    """Wrap ``transport`` in a bulk transport that fetches each request's ``url`` once, without retries."""

    def send(requests_df: DataFrame, attempt: int) -> DataFrame:
        return fetch(requests_df, transport, replace(policy, attempts=1)).select(
            *requests_df.columns, "http_status", "body"
        )

    return send


def recorded(responses_df: DataFrame, join_keys: Sequence[str]) -> BulkTransport:
    """Replay recorded responses: a request's nth attempt gets the nth response for its ``join_keys``, if any."""
    response_number = row_number().over(
        Window.partitionBy(*join_keys).orderBy("fetched_at", "response_id")
    )

    def send(requests_df: DataFrame, attempt: int) -> DataFrame:
        attempt_df = (
            responses_df.withColumn("place", response_number)
            .where(col("place") == attempt)
            .dropna(subset="http_status")
        )
        # Force a sort-merge join: bodies compress so well that Spark would broadcast them based on file size.
        return requests_df.join(
            attempt_df.select(*join_keys, "http_status", "body").hint("merge"),
            list(join_keys),
            "left",
        )

    return send


def _fetch_batches(
    transport: Transport, policy: FetchPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Response bodies are much larger than requests, so fetch in small chunks to limit memory use.
    chunk_size = policy.threads * 16
    with ThreadPoolExecutor(policy.threads) as pool:
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                requests = batch.slice(start, chunk_size)
                responses_per_request = list(
                    pool.map(
                        partial(_fetch_with_retries, transport, policy),
                        requests["url"].to_pylist(),
                    )
                )
                repeated_requests = requests.take(
                    [
                        index
                        for index, responses in enumerate(responses_per_request)
                        for _ in responses
                    ]
                )
                responses = pa.RecordBatch.from_pylist(
                    [
                        response
                        for responses in responses_per_request
                        for response in responses
                    ],
                    _ARROW_RESPONSE_SCHEMA,
                )
                yield pa.record_batch(
                    repeated_requests.columns + responses.columns,
                    repeated_requests.column_names + responses.column_names,
                )


def _fetch_with_retries(
    transport: Transport, policy: FetchPolicy, url: str
) -> list[dict]:
    responses = []
    for attempt in range(1, policy.attempts + 1):
        if responses:
            time.sleep(policy.backoff_seconds * 2 ** (len(responses) - 1))
        try:
            (status, body), error = transport(url, policy.timeout_seconds), None
        except Exception as exc:
            status, body, error = None, None, repr(exc)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        responses.append(
            {
                "fetched_at": now,
                "http_status": status,
                "body": body,
                "attempt": attempt,
                "error": error,
            }
        )
        if status is not None and status not in _RETRYABLE_STATUSES:
            break
    return responses
