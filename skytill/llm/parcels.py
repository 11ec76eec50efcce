"""Shuffle many small integer records as a few compressed rows.

One Spark row per record is too expensive for operators that emit a record for every word in the corpus.
Instead, each task packs all records for a receiver into one message, which ``groupBy("receiver")`` delivers.
"""

from __future__ import annotations

import math
import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from skytill.llm.arrays import hash_combine, runs, argsort_rows
from skytill.llm.frames import apply_per_group

MESSAGE_SCHEMA = "sender long, receiver long, parcel binary"

# Maximum messages per task. Beyond this, messages become too small to be worth packing.
MAX_FAN_OUT = 1024

# Packed array header: length, base value, delta-encoding flag and bytes per value.
_ARRAY_HEADER = "<qq?B"
# Byte plane header: compressed size.
_PLANE_HEADER = "<I"


def pack_columns(*columns: np.ndarray) -> bytes:
    """Compress integer arrays one byte plane at a time.

    Arrays sorted in ``argsort_rows`` order are delta-encoded; others are stored as offsets from their minimum.
    """
    parts, codec = [], pa.Codec("zstd")
    for column in columns:
        values = column.astype("<i8", copy=False)
        unsigned = values.view("<u8")
        delta_encoded = bool((unsigned[:-1] <= unsigned[1:]).all())
        base = int(values[0] if delta_encoded else values.min()) if len(values) else 0
        residuals = (values - base).view("<u8")
        if delta_encoded:
            np.subtract(unsigned[1:], unsigned[:-1], out=residuals[1:])
        byte_width = (int(residuals.max(initial=0)).bit_length() + 7) // 8
        parts.append(
            struct.pack(_ARRAY_HEADER, len(values), base, delta_encoded, byte_width)
        )
        for plane in residuals.view(np.uint8).reshape(-1, 8).T[:byte_width]:
            compressed = codec.compress(plane.copy(), asbytes=True)
            parts += [struct.pack(_PLANE_HEADER, len(compressed)), compressed]
    return b"".join(parts)


def unpack(parcel: pa.BinaryScalar) -> list[np.ndarray]:
    """Decode a ``pack_columns`` payload into 64-bit integer arrays."""
    stream = pa.BufferReader(parcel.as_buffer())
    columns = []
    codec = pa.Codec("zstd")

    def read_header(fmt: str) -> tuple[int, ...]:
        return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))

    while stream.tell() < stream.size():
        count, base, delta_encoded, byte_width = read_header(_ARRAY_HEADER)
        column = np.zeros(count, "<i8")
        for plane in column.view(np.uint8).reshape(-1, 8).T[:byte_width]:
            compressed = stream.read_buffer(*read_header(_PLANE_HEADER))
            plane[:] = np.frombuffer(
                codec.decompress(compressed, count, asbytes=True), np.uint8
            )
        if delta_encoded and byte_width:
            np.cumsum(column, out=column)
        column += base
        columns.append(column)
    return columns


def empty_messages() -> pa.Table:
    """Return an empty message table, for tasks with nothing to send."""
    return _to_message_table(0, {})


def get_receiver(messages: pa.Table) -> int:
    """Return the receiver id of a group of delivered messages."""
    return messages["receiver"][0].as_py()


def unpack_messages(messages: pa.Table, num_columns: int) -> list[np.ndarray]:
    """Decode messages into a sender column and ``num_columns`` data columns, sorted by sender, then send order."""
    if not messages.num_rows:
        return [np.zeros(0, np.int64)] * (1 + num_columns)
    columns = _decode_payloads(messages)[1:]
    order = argsort_rows(columns[0])
    return [columns.pop(0)[order] for _ in range(1 + num_columns)]


@dataclass(frozen=True)
class Route:
    """Routes records from a given number of senders to a given number of receivers.

    With more receivers than ``fan_out``, records are first batched by receiver group and then
    repartitioned at each hop. This keeps messages large regardless of corpus size.
    """

    senders: int
    receivers: int
    fan_out: int = MAX_FAN_OUT

    @property
    def back(self) -> Route:
        """The reverse route, used for responses."""
        return Route(self.receivers, self.senders, self.fan_out)

    def post(
        self, sender: int, receivers: np.ndarray, *columns: np.ndarray
    ) -> pa.Table:
        """Pack records into ``MESSAGE_SCHEMA`` rows for delivery. Sender and receiver ids must be non-negative."""
        return self._sort(
            1, sender, [receivers, np.full(len(receivers), sender), *columns]
        )

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Relay messages until each contains records for a single ``receiver``."""
        for hop in range(1, self._hops):
            relay_id = pmod(
                xxhash64("sender"), lit(self.senders // self._branches**hop + 1)
            )
            grouped = messages.withColumn("sender", relay_id).groupBy(
                "sender", "receiver"
            )
            messages = apply_per_group(
                grouped, self._relay, MESSAGE_SCHEMA, hop=hop + 1
            )
        return messages.drop("sender")

    @property
    def _hops(self) -> int:
        return math.ceil(math.log(max(self.receivers, 2), self.fan_out))

    @property
    def _branches(self) -> int:
        return math.ceil(self.receivers ** (1 / self._hops))

    def _relay(self, messages: pa.Table, hop: int) -> pa.Table:
        return self._sort(
            hop, messages["sender"][0].as_py(), _decode_payloads(messages)
        )

    def _sort(self, hop: int, sender: int, columns: list[np.ndarray]) -> pa.Table:
        targets = (
            columns[0]
            if hop == self._hops
            else hash_combine(columns[0], np.int64(0)) % self._branches**hop
        )
        order = argsort_rows(targets)
        payloads = {
            target: pack_columns(*(column[order[rows]] for column in columns))
            for target, rows in runs(targets[order])
        }
        return _to_message_table(sender, payloads)


def _to_message_table(sender: int, payloads: dict[int, bytes]) -> pa.Table:
    schema = pa.schema(
        {"sender": pa.int64(), "receiver": pa.int64(), "parcel": pa.binary()}
    )
    return pa.table(
        [[sender] * len(payloads), list(payloads), list(payloads.values())],
        schema=schema,
    )


def _decode_payloads(messages: pa.Table) -> list[np.ndarray]:
    column_chunks = list(zip(*map(unpack, messages["parcel"])))
    return [np.concatenate(column_chunks.pop(0)) for _ in range(len(column_chunks))]
