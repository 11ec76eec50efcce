"""Word tokenization and hashing helpers for Spark columns and for Arrow arrays inside a task."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_count,
    regexp_replace,
    translate,
    trim,
)

from skytill.llm.arrays import (
    cache_sized_slices,
    read_longs,
    hash_combine,
    lengths_to_offsets,
    runs,
)

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Words up to this length use vectorized hashing, eight bytes at a time. Longer ones are hashed individually.
_SHORT_WORD_BYTES = 32


def count_words(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse ASCII whitespace to single spaces and trim the ends. Null becomes an empty string."""
    return trim(
        regexp_replace(coalesce(text, lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def batch_slices(sizes: np.ndarray, max_batch_size: int) -> Iterator[slice]:
    """Yield balanced row slices whose total size exceeds ``max_batch_size`` by at most one row.

    Unused Arrow memory is released after the last slice, since the worker is reused for other tasks.
    """
    offsets = lengths_to_offsets(sizes + 1)
    num_batches = offsets[-1] // max_batch_size + 1
    for _, batch_slice in runs(offsets[:-1] * num_batches // max(offsets[-1], 1)):
        yield batch_slice
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return (
        texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False).tolist()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of all texts and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), list_lengths(word_lists)


def factorize_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode words, returning each word's index and a 64-bit hash of each distinct word."""
    encoded = words.dictionary_encode()
    return encoded.indices.to_numpy(), hash_words(encoded.dictionary)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    hashes = np.empty(len(words), np.int64)
    for batch_slice in cache_sized_slices(len(words)):
        hashes[batch_slice] = _hash_word_batch(words[batch_slice].cast(pa.binary()))
    return hashes


def lookup_indices(
    values: np.ndarray | pa.Array, table: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value in ``table``, or -1 if it is absent."""
    return pc.index_in(pa.array(values), pa.array(table)).fill_null(-1).to_numpy()


def _hash_word_batch(words: pa.BinaryArray) -> np.ndarray:
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(words) + 1, 4 * words.offset).astype(
        np.int64
    )
    padded = data[offsets[0] : offsets[-1]].to_pybytes() + bytes(8)
    starts = offsets[:-1] - offsets[0]
    lengths = np.diff(offsets)
    hashes = lengths.copy()
    for byte_offset in range(0, _SHORT_WORD_BYTES, 8):
        pending_indices = np.flatnonzero(lengths > byte_offset)
        excess_bits = 8 * np.maximum(byte_offset + 8 - lengths[pending_indices], 0)
        word_bytes = (
            read_longs(padded, starts[pending_indices] + byte_offset)
            << excess_bits
            >> excess_bits
        )
        hashes[pending_indices] = hash_combine(hashes[pending_indices], word_bytes)
    pending_indices = np.flatnonzero(lengths > _SHORT_WORD_BYTES)
    hashes[pending_indices] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(words.take(pending_indices))), np.uint64
    ).view(np.int64)
    return hashes
