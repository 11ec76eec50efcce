"""One shard of an n-gram model, stored as an Elias-Fano trie in a memory-mapped Arrow file.

Based on Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (SIGIR 2017).
Level k has one node per k-gram, with each context's children stored contiguously. Their word ids
are offset by the previous context's last value, which keeps the whole level in ascending order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs

from skytill.llm.arrays import (
    cache_sized_slices,
    run_start_mask,
    lengths_to_offsets,
    argsort_rows,
    sum_by_group,
)
from skytill.llm.elias_fano import SEQUENCE_TYPE, EliasFano, encode_ascending

# Word id for out-of-vocabulary words, also used to pad n-grams past the end of a text.
NO_WORD = 0

# Maps each byte code to its probability. Log-scale steps are finest near 1; the last code is exactly 0.
_DECADES, _STEPS = 14, 254
PROBABILITIES = np.append(
    10.0 ** (-_DECADES * (np.arange(_STEPS + 1) / _STEPS) ** 2), 0.0
)
_CERTAIN, _IMPOSSIBLE = 0, _STEPS + 1

_LEVELS_SCHEMA = pa.schema(
    {
        "pointers": SEQUENCE_TYPE,
        "words": SEQUENCE_TYPE,
        "probabilities": pa.binary(),
        "backoffs": pa.binary(),
    }
)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Quantise positive probabilities to one-byte codes."""
    return np.rint(
        _STEPS * np.sqrt(np.clip(-np.log10(probabilities) / _DECADES, 0, 1))
    ).astype(np.uint8)


def write_trie(
    uri: str,
    ngrams: Sequence[np.ndarray],
    counts: np.ndarray,
    first_word_counts: np.ndarray,
    discount: float,
):
    """Write a trie from n-gram counts, given one column of word ids per position. Duplicate n-grams are allowed.

    All n-grams with the same first two words must be in the same shard. ``first_word_counts`` is the
    corpus-wide count of each n-gram's first word. Each node stores its discounted conditional
    probability, and each context its backoff weight: the probability mass left for the shorter context.
    """
    rows = argsort_rows(*ngrams)
    parents = np.zeros(len(rows), np.int64)
    parent_counts = np.ones(1, np.int64)
    levels = []
    for depth, column in enumerate(ngrams):
        has_word = column[rows] != NO_WORD
        rows, parents = rows[has_word], parents[has_word]
        is_new = run_start_mask(parents) | run_start_mask(column[rows])
        nodes = np.cumsum(is_new) - 1
        contexts = parents[is_new]
        words = column[rows[is_new]]
        node_counts = (
            sum_by_group(nodes, counts[rows], len(words))
            if depth
            else first_word_counts[rows[is_new]]
        )
        child_counts = np.bincount(contexts, minlength=len(parent_counts))
        deltas = np.where(run_start_mask(contexts), words, np.diff(words, prepend=0))
        level = {
            "pointers": encode_ascending(lengths_to_offsets(child_counts)),
            "words": encode_ascending(lengths_to_offsets(deltas)),
        }
        if depth >= 1:
            level["probabilities"] = quantise(
                (node_counts - discount) / parent_counts[contexts]
            ).tobytes()
        if depth >= 2:
            level["backoffs"] = quantise(
                np.where(child_counts > 0, discount * child_counts / parent_counts, 1)
            ).tobytes()
        levels.append(level)
        parents, parent_counts = nodes, node_counts

    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(path) as stream, pa.ipc.new_file(
        stream, _LEVELS_SCHEMA
    ) as writer:
        writer.write_batch(pa.RecordBatch.from_pylist(levels, _LEVELS_SCHEMA))


class Trie:
    """Reader for a stored trie shard. The trie is empty if no URI is given.

    Files on a mounted filesystem are memory-mapped; files on HDFS or an object store are read in full.
    """

    def __init__(self, uri: str | None):
        self._levels = []
        if uri:
            filesystem, path = _resolve_filesystem(uri)
            self._levels = (
                pa.ipc.open_file(filesystem.open_input_file(path))
                .get_batch(0)
                .to_struct_array()
            )

    def followers(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first words of the shard's n-grams and their distinct successor counts within this shard."""
        words = EliasFano(self._levels[0]["words"])
        pointers = EliasFano(self._levels[1]["pointers"])
        return words[np.arange(1, len(words))], np.diff(
            pointers[np.arange(len(pointers))]
        )

    def look_up(self, ngrams: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's quantised probabilities (second word onward) and backoff weights (third word onward).

        An unseen word has probability 0, and an unseen context has backoff weight 1.
        """
        probabilities = np.full((len(ngrams), len(ngrams[0])), _IMPOSSIBLE, np.uint8)
        backoffs = np.full_like(probabilities, _CERTAIN)
        rows = np.arange(len(ngrams[0]))
        nodes = np.zeros(len(ngrams[0]), np.int64)
        for depth, (level, column) in enumerate(zip(self._levels, ngrams)):
            if depth >= 2:
                backoffs[depth, rows] = np.frombuffer(
                    level["backoffs"].as_buffer(), np.uint8
                )[nodes]
            # Sorted queries share prefixes, so search for each prefix only once.
            words = column[rows]
            is_new = run_start_mask(nodes) | run_start_mask(words)
            nodes = _find_children(level, nodes[is_new], words[is_new])[
                np.cumsum(is_new) - 1
            ]
            rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
            if depth >= 1:
                probabilities[depth, rows] = np.frombuffer(
                    level["probabilities"].as_buffer(), np.uint8
                )[nodes]
        return probabilities[1:], backoffs[2:]


def _find_children(
    level: pa.StructScalar, contexts: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Return the child node for each context and word, or -1 if absent. The level's values have an extra leading 0."""
    pointers = EliasFano(level["pointers"])
    values = EliasFano(level["words"])
    nodes = np.empty(len(words), np.int64)
    for chunk in cache_sized_slices(len(words)):
        starts = pointers[contexts[chunk]]
        ends = pointers[contexts[chunk] + 1]
        targets = values[starts] + words[chunk]
        positions = np.minimum(values.successors(targets), ends)
        nodes[chunk] = (
            positions * ((positions > starts) & (values[positions] == targets)) - 1
        )
    return nodes


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return (
        fs.LocalFileSystem(use_mmap=True)
        if filesystem.type_name == "local"
        else filesystem
    ), path
