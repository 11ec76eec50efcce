"""Vectorized byte-pair encoding (BPE) that applies merges to a batch of words in rank order."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa

from skytill.llm.arrays import run_start_mask, lengths_to_offsets, concat_ranges, runs
from skytill.llm.texts import as_bytes, byte_lengths, lookup_indices

# Sentinel used both as the rank of an unmergeable pair and as the token of an empty node.
_NO_RANK = np.iinfo(np.int32).max


class Vocabulary:
    """A BPE vocabulary of ranked byte strings. Two adjacent tokens merge if their concatenation is a token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self.byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        pairs, merged_ranks = zip(
            *sorted([*merges, (_NO_RANK << 32 | _NO_RANK, _NO_RANK)])
        )
        self._pairs = np.array(pairs)
        self._merged = np.array(merged_ranks, np.int32)
        self.byte_pair_ranks = self.merged(self.byte_ranks[:, None], self.byte_ranks)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a rank file in which each line has a base64-encoded token and its rank, separated by a space."""
        fields = Path(path).read_bytes().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        )

    def merged(
        self, left: np.ndarray | np.int32, right: np.ndarray | np.int32
    ) -> np.ndarray:
        """Return the rank of each pair's merged token, or ``_NO_RANK`` if the pair cannot merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_RANK)


def encode_words(
    words: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids of all words and the token count of each word.

    Within a word, the lowest-ranked pair merges first, with ties broken left to right.
    Words already in the vocabulary are not split.
    """
    state = _MergeState(words, vocabulary)
    while state.queue:
        state.merge(heapq.heappop(state.queue))
    is_token = state.token != _NO_RANK
    return state.token[is_token], np.diff(
        np.cumsum(is_token, dtype=np.int32)[state.borders]
    )


class _MergeState:
    """A linked list of tokens, with words separated by empty nodes, and an inverted index of adjacent pairs.

    ``index`` maps each merge rank to the nodes where pairs of that rank start.
    Entries are deleted lazily when a pair is broken up; ``rank`` determines which are still valid.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        word_token_ids = lookup_indices(words, vocabulary.tokens)
        is_oov = word_token_ids < 0
        lengths = np.where(is_oov, byte_lengths(words), 1)
        self.borders = lengths_to_offsets(lengths + 1)
        starts = self.borders[:-1] + 1
        nodes = np.arange(self.borders[-1] + 1, dtype=np.int32)
        self.token = np.full(len(nodes), _NO_RANK, np.int32)
        self.token[starts[~is_oov]] = word_token_ids[~is_oov]
        oov_bytes = np.frombuffer(b"".join(as_bytes(words.filter(is_oov))), np.uint8)
        byte_nodes = concat_ranges(starts[is_oov], lengths[is_oov])
        self.token[byte_nodes] = vocabulary.byte_ranks[oov_bytes]
        self.previous, self.next = nodes - 1, nodes + 1
        self.rank = np.full(len(nodes), _NO_RANK, np.int32)
        self.rank[byte_nodes] = vocabulary.byte_pair_ranks[
            oov_bytes, np.roll(oov_bytes, -1)
        ]
        self.rank[starts + lengths - 1] = _NO_RANK
        self.index: dict[int, list[np.ndarray]] = {}
        self.queue: list[int] = []
        self._enter(nodes)

    def merge(self, rank: int) -> None:
        """Merge the pairs of the given rank, and enqueue the pairs that the new tokens form with their neighbours."""
        candidates = np.concatenate(self.index.pop(rank))
        candidates = np.sort(candidates[self.rank[candidates] == rank])
        if not len(candidates):
            return
        nodes = self._without_overlaps(candidates[run_start_mask(candidates)])
        prev_nodes = self.previous[nodes]
        next_nodes = self.next[self.next[nodes]]
        token = np.int32(rank)
        left_tokens = self.token[prev_nodes]
        follows_merge = (next_nodes[:-1] == nodes[1:]).nonzero()[0] + 1
        prev_nodes[follows_merge], left_tokens[follows_merge] = (
            nodes[follows_merge - 1],
            token,
        )
        left_ranks = self.vocabulary.merged(left_tokens, token)
        right_ranks = self.vocabulary.merged(token, self.token[next_nodes])

        # A new pair with a lower rank takes priority, so defer the remaining merges in its word.
        if (has_lower_rank := np.minimum(left_ranks, right_ranks) < rank).any():
            prefix_counts = np.cumsum(has_lower_rank) - has_lower_rank
            ready = prefix_counts == np.maximum.accumulate(
                np.where(
                    run_start_mask(self.borders.searchsorted(nodes)), prefix_counts, 0
                )
            )
            nodes = nodes[ready]
            prev_nodes = prev_nodes[ready]
            next_nodes = next_nodes[ready]
            left_ranks = left_ranks[ready]
            right_ranks = right_ranks[ready]
            self._enter(candidates)

        removed_nodes = self.next[nodes]
        self.token[removed_nodes] = self.rank[removed_nodes] = _NO_RANK
        self.token[nodes], self.next[nodes], self.previous[next_nodes] = (
            token,
            next_nodes,
            nodes,
        )
        self.rank[nodes] = right_ranks
        self.rank[prev_nodes] = left_ranks
        self._enter(np.concatenate([prev_nodes, nodes]))

    def _without_overlaps(self, nodes: np.ndarray) -> np.ndarray:
        """Keep every other pair, starting with the first, in each run of overlapping pairs such as "aaaa"."""
        overlaps = self.next[nodes[:-1]] == nodes[1:]
        if not overlaps.any():
            return nodes
        indices = np.arange(len(nodes))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return nodes[(indices - run_starts) % 2 == 0]

    def _enter(self, nodes: np.ndarray) -> None:
        nodes = nodes[self.rank[nodes] != _NO_RANK]
        entries = np.sort(self.rank[nodes].astype(np.int64) << 32 | nodes)
        nodes = entries.astype(np.int32)
        for rank, run_slice in runs(entries >> 32):
            if rank not in self.index:
                heapq.heappush(self.queue, rank)
            self.index.setdefault(rank, []).append(nodes[run_slice])
