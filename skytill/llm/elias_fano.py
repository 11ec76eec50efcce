"""Elias-Fano encoding of sorted integers, using about ``2 + log2(mean gap)`` bits per value."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from skytill.llm.arrays import read_longs, lengths_to_offsets

SEQUENCE_TYPE = pa.struct(
    {"low_bits": pa.int8(), "lows": pa.binary(), "highs": pa.binary()}
)


def encode_ascending(values: np.ndarray) -> dict:
    """Encode ascending integers as a ``SEQUENCE_TYPE``: bit-packed low bits and unary-coded gaps between high parts."""
    max_value = int(values.max(initial=0))
    low_bits = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
    value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
    lows = np.packbits(
        np.unpackbits(value_bytes, axis=1, count=low_bits, bitorder="little"),
        bitorder="little",
    )
    unary = np.zeros((max_value >> low_bits) + len(values) + 1, bool)
    unary[(values >> low_bits) + np.arange(len(values))] = True
    # Pad the buffer so that an eight-byte read at any offset stays in bounds.
    return {
        "low_bits": low_bits,
        "lows": lows.tobytes() + bytes(8),
        "highs": np.packbits(unary).tobytes(),
    }


class EliasFano:
    """Reader for a ``SEQUENCE_TYPE`` value. Low bits are read in place; only the high-bits index is built in memory."""

    def __init__(self, sequence: pa.StructScalar):
        self._low_bits = sequence["low_bits"].as_py()
        self._packed_lows = sequence["lows"].as_buffer()
        unary = np.unpackbits(
            np.frombuffer(sequence["highs"].as_buffer(), np.uint8)
        ).view(bool)
        self._highs = np.flatnonzero(unary)
        self._highs -= np.arange(len(self._highs))

    def __len__(self) -> int:
        return len(self._highs)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return self._highs[places] << self._low_bits | self._lows(places)

    def successors(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the first element >= each value, or the sequence length if there is none."""
        buckets = np.minimum(values >> self._low_bits, len(self._bucket_starts) - 2)
        places = self._bucket_starts[buckets]
        sizes = self._bucket_starts[buckets + 1] - places
        lows = values & (1 << self._low_bits) - 1
        query_indices = np.arange(len(values))
        while len(active := np.flatnonzero(sizes > 0)):
            query_indices = query_indices[active]
            sizes = sizes[active]
            lows = lows[active]
            starts = places[query_indices]
            half_sizes = sizes >> 1
            places[query_indices] = starts + (
                self._lows(starts + half_sizes) < lows
            ) * (sizes - half_sizes)
            sizes = half_sizes
        return places

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        """Start offset of each high-bits bucket. A trailing empty bucket covers all larger values."""
        return lengths_to_offsets(np.append(np.bincount(self._highs), 0))

    def _lows(self, places: np.ndarray) -> np.ndarray:
        bit_offsets = places * self._low_bits
        return (
            read_longs(self._packed_lows, bit_offsets >> 3) >> (bit_offsets & 7)
            & (1 << self._low_bits) - 1
        )
