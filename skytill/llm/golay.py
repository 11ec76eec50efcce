"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096
codewords. Words that are close therefore decode to the same few 12-bit codeword indices.
"""

from __future__ import annotations

import itertools

import numpy as np

from skytill.llm.arrays import lengths_to_offsets, lengths_to_segment_ids, concat_ranges

# Fingerprints within this Hamming distance are guaranteed to share a key.
MAX_DISTANCE = 3

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, and the code's dimensions.
_GENERATOR = 0xC75
_CODE_BITS = 23
_INDEX_BITS = 12
_CHECK_BITS = 11
# Bit offset and width of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))

# One variable-length list per fingerprint, stored as (flattened values, list lengths).
_RaggedArray = tuple[np.ndarray, np.ndarray]


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _CODE_BITS)):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


def _errors_by_syndrome() -> np.ndarray:
    bit_masks = [1 << bit for bit in range(_CODE_BITS)]
    errors = np.array(
        [
            sum(masks)
            for weight in range(4)
            for masks in itertools.combinations(bit_masks, weight)
        ]
    )
    return errors[np.argsort(_syndromes(errors))]


_ERRORS = _errors_by_syndrome()


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Return the index of the codeword nearest to each 23-bit word."""
    return (words ^ _ERRORS[_syndromes(words)]) >> _CHECK_BITS


def nearby_indices(words: np.ndarray, width: int) -> _RaggedArray:
    """Return one to six codeword indices per word, such that words at most one bit apart share an index.

    Two words that are one bit apart have opposite parity. The even-parity word is decoded as is,
    and the odd-parity word is decoded with each of its bits flipped in turn.
    """
    flip_masks = (np.bitwise_count(words) & 1).astype(np.int64)[:, None] << np.arange(
        width
    )
    indices = np.sort(codeword_index(words[:, None] ^ flip_masks), axis=1)
    is_distinct = np.diff(indices, axis=1, prepend=-1) != 0
    return indices[is_distinct], is_distinct.sum(axis=1)


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of keys and their fingerprints, with about 50 keys per fingerprint.

    Three bit errors in three segments either leave at most one in each, or leave one segment intact
    and at most one error in another. The first case is covered by combining the nearby indices of all
    three segments, and the second by combining one exact segment with the nearby indices of another.
    Keys that span segments have over 30 bits, so unrelated fingerprints rarely collide.
    """
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    exact = [(segment, np.ones(len(segment), np.int64)) for segment in segments]
    nearby = [
        nearby_indices(segment, width)
        for segment, (_, width) in zip(segments, _SEGMENTS)
    ]
    tables = [_extend_prefixes(_extend_prefixes(nearby[0], nearby[1]), nearby[2])]
    tables += [
        _extend_prefixes(exact[i], nearby[j])
        for i, j in itertools.permutations(range(3), 2)
    ]
    keys = np.concatenate(
        [values * len(tables) + table_id for table_id, (values, _) in enumerate(tables)]
    )
    return keys, np.concatenate(
        [np.repeat(fingerprints, lengths) for _, lengths in tables]
    )


def _extend_prefixes(prefixes: _RaggedArray, indices: _RaggedArray) -> _RaggedArray:
    """Return the Cartesian product of each fingerprint's prefixes and indices, with each pair bit-packed."""
    row_ids = lengths_to_segment_ids(prefixes[1])
    suffix_counts = indices[1][row_ids]
    suffixes = indices[0][
        concat_ranges(lengths_to_offsets(indices[1])[row_ids], suffix_counts)
    ]
    return (
        np.repeat(prefixes[0], suffix_counts) << _INDEX_BITS | suffixes,
        prefixes[1] * indices[1],
    )
