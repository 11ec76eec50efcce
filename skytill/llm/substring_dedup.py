"""Cross-document substring deduplication using level-wise prefix doubling.

A window of words can occur in two documents only if both its halves do. The search therefore starts
with short windows, and each level extends only the duplicated ones to twice their length. A window's
hash is built from the hashes of its halves, as in Karp, Miller and Rosenberg (STOC 1972).
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from skytill.llm.arrays import (
    group_rows,
    hash_combine,
    lengths_to_offsets,
    lengths_to_segment_ids,
    fast_mod,
    sum_by_group,
)
from skytill.llm.frames import (
    deduplicate_by_id,
    choose_partition_count,
    apply_per_cogroup,
    apply_per_group,
)
from skytill.llm.parcels import (
    MESSAGE_SCHEMA,
    Route,
    empty_messages,
    unpack_messages,
    get_receiver,
)
from skytill.llm.texts import hash_words, lookup_indices, split_words

_RESULT_SCHEMA = "id long, text binary, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
_WORD_AND_SPACE = re.compile(rb"\S+\s*")
# Size of the truncated-hash key space per byte of a shard, which gives a collision rate of about 1%.
_SHORT_NAMES_PER_BYTE = 16


def remove_repeated_passages(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_words: int = 13,
    first_length: int = 4,
    shard_bytes: int = 1 << 22,
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` that also occurs in a document with a smaller id.

    Window lengths double from ``first_length``, with overlapping halves in the last step: 4, 8 and 13
    by default. Each shard holds about ``shard_bytes`` of text and is skipped once it has no candidates
    left. Texts are shuffled once; later shuffles carry only hashes. A shard emits each distinct window
    once, so a passage shared by most documents does not become a hot key.

    Returns each document's integer id, its remaining text, ``n_words``, ``n_removed`` and
    ``removed_spans``, the zero-based word ranges from ``start`` (inclusive) to ``end`` (exclusive).
    A word is removed along with its trailing whitespace. Windows are matched against the original
    input, with a hash collision probability below 1e-13.

    Null and empty texts have no words and are returned unchanged, like any text without duplicates.
    Repeats within one document are kept, and long texts are not truncated. Null or duplicate ids are
    handled as in ``deduplicate_by_id``. Empty input returns no rows. Other columns are ignored,
    regardless of their names.
    """
    if min(window_words, first_length) < 1 or first_length.bit_count() != 1:
        raise ValueError(
            "window_words must be at least 1, and first_length a power of two"
        )
    texts = deduplicate_by_id(
        docs.select(col(id_col).cast("long"), text_col).toDF("id", "text"), "id", "text"
    )
    num_shards = choose_partition_count(
        docs.sparkSession,
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0,
        shard_bytes,
    )
    route = Route(senders=num_shards, receivers=num_shards)
    shards = texts.withColumn("shard", pmod(xxhash64("id"), lit(num_shards))).groupBy(
        "shard"
    )

    level = _LevelTasks(
        route,
        min(first_length, window_words),
        window_words,
        _SHORT_NAMES_PER_BYTE * shard_bytes,
    )
    candidates = apply_per_group(shards, level.propose_all, MESSAGE_SCHEMA)
    while True:
        duplicates = apply_per_group(
            route.deliver(candidates).groupBy("receiver"), level.judge, MESSAGE_SCHEMA
        )
        duplicates_by_shard = route.back.deliver(duplicates).groupBy("receiver")
        if level.is_last:
            break
        level = replace(level, length=min(2 * level.length, window_words))
        candidates = apply_per_cogroup(
            shards, duplicates_by_shard, level.propose_extensions, MESSAGE_SCHEMA
        )

    result = apply_per_cogroup(
        shards, duplicates_by_shard, level.cut, _RESULT_SCHEMA
    ).withColumn("text", col("text").cast("string"))
    return result.toDF(id_col, text_col, *result.columns[2:])


class _WindowHashes:
    """Hashes of the windows starting at each word of a shard, extendable to longer window lengths."""

    def __init__(self, docs: pa.Table):
        docs = docs.sort_by("id")
        self.shard = docs["shard"][0].as_py()
        self.ids = docs["id"].to_numpy()
        self.texts = docs["text"].combine_chunks()
        words, self.counts = split_words(self.texts)
        self.owners = lengths_to_segment_ids(self.counts)
        self.room = np.repeat(np.cumsum(self.counts), self.counts) - np.arange(
            len(words)
        )
        self.length, self.hashes = 1, hash_words(words)
        self._halves = self.hashes, self.hashes

    def grow(self, length: int) -> None:
        """Extend the hashes to windows of ``length`` words."""
        while self.length < length:
            step = min(self.length, length - self.length)
            self._halves = self.hashes, np.roll(self.hashes, -step)
            self.length, self.hashes = self.length + step, hash_combine(*self._halves)

    def addresses(self, starts: np.ndarray) -> np.ndarray:
        """Return a secondary hash of the windows at ``starts``, used as their partition key."""
        left, right = self._halves
        return left[starts] ^ right[starts] >> 1


@dataclass(frozen=True)
class _LevelTasks:
    """The task functions for windows of one length."""

    route: Route
    length: int
    window_words: int
    short_names: int

    @property
    def is_last(self) -> bool:
        return self.length == self.window_words

    def propose_all(self, docs: pa.Table) -> pa.Table:
        """Emit every window of a shard as a duplicate candidate."""
        windows = _WindowHashes(docs)
        return self._propose(windows, windows.room >= self.length)

    def propose_extensions(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Emit the windows whose halves were both duplicates at the previous level."""
        if not responses.num_rows:
            return empty_messages()
        prev_level = replace(self, length=1 << (self.length - 1).bit_length() - 1)
        windows = _WindowHashes(docs)
        is_duplicate = prev_level._find(windows, unpack_messages(responses, 2)[1]) >= 0
        both_halves_match = is_duplicate & np.roll(
            is_duplicate, prev_level.length - self.length
        )
        return self._propose(windows, both_halves_match & (windows.room >= self.length))

    def judge(self, messages: pa.Table) -> pa.Table:
        """Reply to each shard with its windows that occur in multiple documents, and the smallest document id for each."""
        shards, fingerprints, is_shared, first_ids = unpack_messages(messages, 3)
        first_rows, group_ids = group_rows(fingerprints)
        min_ids = first_ids[first_rows]
        np.minimum.at(min_ids, group_ids, first_ids)
        is_duplicate = (
            sum_by_group(group_ids, 1 + is_shared, len(first_rows))[group_ids] > 1
        )
        return self.route.back.post(
            get_receiver(messages),
            shards[is_duplicate],
            fingerprints[is_duplicate],
            min_ids[group_ids[is_duplicate]],
        )

    def cut(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Remove the words covered by windows that also occur in a document with a smaller id."""
        windows = _WindowHashes(docs)
        _, fingerprints, first_ids = unpack_messages(responses, 2)
        match_indices = self._find(windows, fingerprints)
        starts = np.flatnonzero(match_indices >= 0)
        starts = starts[
            first_ids[match_indices[starts]] < windows.ids[windows.owners[starts]]
        ]

        doc_indices = windows.owners[starts]
        is_span_start = (np.diff(starts, prepend=0) > self.length) | (
            np.diff(doc_indices, prepend=-1) != 0
        )
        starts -= lengths_to_offsets(windows.counts)[doc_indices]
        doc_indices, starts, ends = (
            doc_indices[is_span_start],
            starts[is_span_start],
            starts[np.roll(is_span_start, -1)] + self.length,
        )
        spans = pa.ListArray.from_arrays(
            lengths_to_offsets(
                np.bincount(doc_indices, minlength=len(windows.ids))
            ).astype(np.int32),
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        )
        texts = map(
            _remove_spans,
            windows.texts.cast(pa.binary()).to_pylist(),
            spans.to_pylist(),
        )
        return pa.table(
            {
                "id": windows.ids,
                "text": pa.array(texts, pa.binary()),
                "n_words": windows.counts,
                "n_removed": sum_by_group(doc_indices, ends - starts, len(windows.ids)),
                "removed_spans": spans,
            }
        )

    def _names(self, windows: _WindowHashes) -> np.ndarray:
        """Return window fingerprints, truncated before the last level, where a collision only keeps an extra candidate."""
        windows.grow(self.length)
        return (
            windows.hashes
            if self.is_last
            else fast_mod(windows.hashes, self.short_names)
        )

    def _find(self, windows: _WindowHashes, fingerprints: np.ndarray) -> np.ndarray:
        """Return each window's index in ``fingerprints``, or -1 if it is absent or runs past the end of its document."""
        return np.where(
            windows.room >= self.length,
            lookup_indices(self._names(windows), fingerprints),
            -1,
        )

    def _propose(self, windows: _WindowHashes, is_candidate: np.ndarray) -> pa.Table:
        starts = np.flatnonzero(is_candidate)
        fingerprints = self._names(windows)[starts]
        doc_indices = windows.owners[starts]
        receivers = fast_mod(windows.addresses(starts), self.route.receivers)
        first_rows, group_ids = group_rows(receivers, fingerprints)
        first_doc_indices = doc_indices[first_rows]
        is_shared = np.zeros(len(first_rows), bool)
        is_shared[group_ids[doc_indices != first_doc_indices[group_ids]]] = True
        # Only the last level needs to know which document came first.
        first_ids = (
            windows.ids[first_doc_indices]
            if self.is_last
            else np.zeros_like(first_rows)
        )
        return self.route.post(
            windows.shard,
            receivers[first_rows],
            fingerprints[first_rows],
            is_shared,
            first_ids,
        )


def _remove_spans(text: bytes | None, spans: list[dict[str, int]]) -> bytes | None:
    if not spans:
        return text
    words = _WORD_AND_SPACE.findall(text)
    retained_ranges = zip(
        [0, *(span["end"] for span in spans)],
        [*(span["start"] for span in spans), len(words)],
    )
    return text[: len(text) - len(text.lstrip())] + b"".join(
        b"".join(words[start:end]) for start, end in retained_ranges
    )
