"""NumPy helpers for ragged arrays and for grouping rows within a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Multipliers taken from the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)
_CACHE_BLOCK_SIZE = 1 << 14


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Iterate over runs of equal integers as ``(value, slice)`` pairs."""
    starts = np.flatnonzero(run_start_mask(values)).tolist()
    return zip(values[starts].tolist(), map(slice, starts, [*starts[1:], len(values)]))


def cache_sized_slices(length: int) -> Iterator[slice]:
    """Split ``length`` elements into slices small enough to stay in CPU cache across repeated passes."""
    return (
        slice(start, start + _CACHE_BLOCK_SIZE)
        for start in range(0, length, _CACHE_BLOCK_SIZE)
    )


def hash_combine(left: np.ndarray, right: np.ndarray | np.int64) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of 64-bit integers."""
    hashes = np.empty(len(left), np.uint64)
    right = np.broadcast_to(right.view(np.uint64), left.shape)
    for block in cache_sized_slices(len(left)):
        mixed = np.multiply(left[block].view(np.uint64), _GOLDEN, out=hashes[block])
        mixed ^= mixed >> 32
        mixed += right[block]
        mixed *= _SCRAMBLE
        mixed ^= mixed >> 29
    return hashes.view(np.int64)


def fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor`` using NumPy's vectorised floor division."""
    multiples = values // divisor
    multiples *= divisor
    return np.subtract(values, multiples, out=multiples)


def read_longs(buffer: bytes | pa.Buffer, offsets: np.ndarray) -> np.ndarray:
    """Read a little-endian int64 at each byte offset."""
    return np.ndarray(len(buffer) - 7, "V8", buffer, strides=1)[offsets].view("<i8")


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by the given integer columns, compared as unsigned."""
    return _argsort_digits(list(_radix_digits(columns)))


def group_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group equal rows. Return each group's first row index, in ``argsort_rows`` order, and each row's group id."""
    digits = list(_radix_digits(columns))
    order = _argsort_digits(digits)
    is_group_start = np.logical_or.reduce(
        [run_start_mask(digit[order]) for digit in digits]
    )
    sorted_group_ids = is_group_start.astype(np.int64)
    group_ids = np.empty(len(order), np.int64)
    sorted_group_ids[:1] = 0
    group_ids[order] = np.cumsum(sorted_group_ids, out=sorted_group_ids)
    return order[np.flatnonzero(is_group_start)], group_ids


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum values by group id, returning float64 for float input and int64 otherwise."""
    sums = np.bincount(group_ids, values, num_groups)
    return sums.astype(np.float64 if values.dtype.kind == "f" else np.int64)


def _radix_digits(columns: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """Pack each row's bits into radix digits, least significant first, leaving room for the row index."""
    num_rows = len(columns[0])
    digit_width = 64 - num_rows.bit_length()
    digit = np.zeros(num_rows, np.uint64)
    used_bits = 0
    for column in reversed(columns):
        bits = column.astype(np.int64, copy=False).view(np.uint64)
        remaining_bits = int(bits.max(initial=0)).bit_length()
        while used_bits + remaining_bits > digit_width:
            free_bits = digit_width - used_bits
            yield digit | (bits & (1 << free_bits) - 1) << used_bits
            digit = np.zeros(num_rows, np.uint64)
            used_bits = 0
            bits = bits >> free_bits
            remaining_bits = remaining_bits - free_bits
        digit |= bits << used_bits
        used_bits += remaining_bits
    yield digit


def _argsort_digits(digits: Sequence[np.ndarray]) -> np.ndarray:
    """Argsort by radix digits. Packing the row index into the low bits is several times faster than ``np.lexsort``."""
    row_indices = np.arange(len(digits[0]), dtype=np.uint64)
    index_bits = len(row_indices).bit_length()

    def argsort_digit(digit: np.ndarray) -> np.ndarray:
        keys = digit << index_bits
        keys |= row_indices
        keys.sort()
        keys &= (1 << index_bits) - 1
        return keys.view(np.int64)

    order = argsort_digit(digits[0])
    for digit in digits[1:]:
        order = order[argsort_digit(digit[order])]
    return order
