"""Partitioned lookup tables of per-word corpus statistics that are too large to broadcast."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skytill.llm.arrays import group_rows, argsort_rows, sum_by_group
from skytill.llm.frames import apply_per_cogroup, apply_per_group
from skytill.llm.parcels import (
    MESSAGE_SCHEMA,
    Route,
    empty_messages,
    pack_columns,
    unpack_messages,
    get_receiver,
    unpack,
)
from skytill.llm.texts import lookup_indices

# The value columns that a lookup can request.
ID_AND_TOTAL, TOTAL = slice(0, 2), slice(1, 2)

_PARTITION_SCHEMA = "part long, size long, entries binary"


@dataclass(frozen=True)
class WordTable:
    """Builds and queries a table whose integer keys are partitioned across ``parts`` packed rows."""

    parts: int

    def post(
        self, num_senders: int, sender: int, keys: np.ndarray, *values: np.ndarray
    ) -> pa.Table:
        """Build messages that route each key and its values to the key's partition."""
        return Route(num_senders, self.parts).post(
            sender, keys % self.parts, keys, *values
        )

    def totals(self, messages: DataFrame, num_senders: int) -> DataFrame:
        """Sum amounts by key. Each key gets its total and a positive id, assigned by descending total within its partition."""
        return apply_per_group(
            Route(num_senders, self.parts).deliver(messages).groupBy("receiver"),
            self._add_up,
            _PARTITION_SCHEMA,
        )

    def look_up(
        self,
        table: DataFrame,
        requesters: DataFrame,
        num_senders: int,
        value_slice: slice,
    ) -> DataFrame:
        """Look up each requester's keys and return the columns in ``value_slice`` as response messages.

        Each row of ``requesters`` has a requester id and packed arrays, the first of which holds its keys.
        """
        route = Route(num_senders, self.parts)

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for requester, packed in zip(*batch.columns):
                    yield from self.post(
                        num_senders, requester.as_py(), unpack(packed)[0]
                    ).to_batches()

        def build_responses(partition: pa.Table, requests: pa.Table) -> pa.Table:
            if not requests.num_rows:
                return empty_messages()
            receivers, requested_keys = unpack_messages(requests, 1)
            keys, *columns = (
                unpack(partition["entries"][0])
                if partition.num_rows
                else [requested_keys[:0]] * 3
            )
            indices = lookup_indices(requested_keys, keys)
            values = [np.append(column, 0)[indices] for column in columns[value_slice]]
            return route.back.post(get_receiver(requests), receivers, *values)

        requests = route.deliver(requesters.mapInArrow(build_requests, MESSAGE_SCHEMA))
        return route.back.deliver(
            apply_per_cogroup(
                table.groupBy("part"),
                requests.groupBy("receiver"),
                build_responses,
                MESSAGE_SCHEMA,
            )
        )

    def answers(
        self, responses: pa.Table, keys: np.ndarray, num_columns: int
    ) -> np.ndarray:
        """Unpack one requester's ``look_up`` responses in the order of its keys. Missing keys get 0."""
        values = np.empty((num_columns, len(keys)), np.int64)
        values[:, argsort_rows(keys % self.parts)] = unpack_messages(
            responses, num_columns
        )[1:]
        return values

    def _add_up(self, messages: pa.Table) -> pa.Table:
        partition_id = get_receiver(messages)
        _, keys, amounts = unpack_messages(messages, 2)
        first_rows, group_ids = group_rows(keys)
        totals = sum_by_group(group_ids, amounts, len(first_rows))
        order = np.argsort(-totals, kind="stable")
        ids = np.arange(1, len(order) + 1) * self.parts + partition_id
        entries = pack_columns(keys[first_rows][order], ids, totals[order])
        return pa.table(
            {"part": [partition_id], "size": [len(ids)], "entries": [entries]}
        )
