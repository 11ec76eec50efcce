"""Feature extraction for the quality model. All features use the full text and need no word list."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytill.llm.arrays import (
    group_rows,
    hash_combine,
    lengths_to_segment_ids,
    sum_by_group,
)
from skytill.llm.texts import (
    as_bytes,
    byte_lengths,
    list_lengths,
    factorize_words,
    split_words,
)

WORD_BUCKETS = 256

# Byte classes other than lowercase and non-ASCII letters. A byte is assigned to the last class that lists it.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    ".,;:'\"()-",
    "!?",
    string.whitespace,
    "\n",
)
_BYTE_TO_CLASS = np.array(
    [
        max(
            (i for i, chars in enumerate(_BYTE_CLASSES, 1) if chr(byte) in chars),
            default=0,
        )
        for byte in range(256)
    ]
)
_SHORT_WORD_BYTES = 3


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: word, repetition and character statistics, then ``WORD_BUCKETS`` hashed word frequencies.

    Null text is treated as empty, so all its features are zero.
    """
    words, word_counts = split_words(pc.ascii_lower(texts))
    word_ids, distinct_hashes = factorize_words(words)
    hashes = distinct_hashes[word_ids]
    text_ids = lengths_to_segment_ids(word_counts)
    word_lengths = byte_lengths(words)
    lines = pc.split_pattern(texts, "\n")
    line_ids = lines.flatten().dictionary_encode().indices.to_numpy()
    line_text_ids = lengths_to_segment_ids(list_lengths(lines))

    def average_per_text(values: np.ndarray) -> np.ndarray:
        return sum_by_group(text_ids, values, len(texts)) / np.maximum(word_counts, 1)

    def is_repeat_at_lag(lag: int) -> np.ndarray:
        is_repeat = np.zeros(len(word_ids), bool)
        is_repeat[lag:] = (word_ids[lag:] == word_ids[:-lag]) & (
            text_ids[lag:] == text_ids[:-lag]
        )
        return is_repeat

    first_indices, group_ids = group_rows(text_ids, word_ids)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, text_ids[first_indices], np.bincount(group_ids))
    within_text = text_ids[2:] == text_ids[:-2]
    trigrams = (
        hash_combine(hash_combine(hashes[:-2], hashes[1:-1]), hashes[2:]) & 0xFFFFFFFF
    )[within_text]
    text_stats = [
        np.log1p(word_counts),
        np.log1p(average_per_text(word_lengths)),
        np.log1p(word_counts / np.maximum(list_lengths(lines), 1)),
        average_per_text(word_lengths == 1),
        average_per_text(word_lengths <= _SHORT_WORD_BYTES),
        average_per_text(is_repeat_at_lag(1)),
        average_per_text(is_repeat_at_lag(2)),
        top_word_counts / np.maximum(word_counts, 1),
        (word_counts - np.bincount(text_ids[first_indices], minlength=len(texts)))
        / np.maximum(word_counts, 1),
        _repetition_ratio(text_ids[2:][within_text], trigrams, len(texts)),
        _repetition_ratio(line_text_ids, line_ids, len(texts)),
    ]
    byte_classes = _BYTE_TO_CLASS[np.frombuffer(b"".join(as_bytes(texts)), np.uint8)]
    char_frequencies = _class_frequencies(
        byte_lengths(texts), byte_classes, len(_BYTE_CLASSES) + 1
    )
    return np.column_stack(
        [
            *text_stats,
            char_frequencies,
            np.sqrt(
                _class_frequencies(word_counts, hashes % WORD_BUCKETS, WORD_BUCKETS)
            ),
        ]
    )


def _class_frequencies(
    lengths: np.ndarray, class_ids: np.ndarray, num_classes: int
) -> np.ndarray:
    """Return the fraction of each text's items in each class."""
    counts = np.bincount(
        lengths_to_segment_ids(lengths) * num_classes + class_ids,
        minlength=len(lengths) * num_classes,
    )
    return counts.reshape(-1, num_classes) / np.maximum(lengths, 1)[:, None]


def _repetition_ratio(
    text_ids: np.ndarray, items: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return the fraction of each text's items that duplicate an earlier item in the same text."""
    totals = np.bincount(text_ids, minlength=num_texts)
    return (
        totals
        - np.bincount(text_ids[group_rows(text_ids, items)[0]], minlength=num_texts)
    ) / np.maximum(totals, 1)
