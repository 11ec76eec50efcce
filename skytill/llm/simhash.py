"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002) bucketed by Golay-code keys."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from skytill.llm.arrays import (
    group_rows,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    argsort_rows,
)
from skytill.llm.frames import (
    deduplicate_by_id,
    salted_join,
    choose_partition_count,
    apply_per_group,
    exclude_ids,
)
from skytill.llm.golay import MAX_DISTANCE, fuzzy_keys
from skytill.llm.texts import byte_lengths, batch_slices, split_words
from skytill.operators.components import connected_components
from skytill.operators.relational import join_lookup
from skytill.session import materialize, scratch_table

_SEED = 42
_BATCH_BYTES = 1 << 20
# Number of fingerprints per key-generation task and per comparison group.
_KEYED_AT_ONCE = 1 << 14
_COMPARED_AT_ONCE = 1 << 12
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = 512,
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents match if their fingerprints are within Hamming distance ``max_distance``; no match is missed.
    Fingerprints are deduplicated before the search, and keys with more than ``tile_size`` distinct
    fingerprints are split across tasks, so neither exact nor near duplicates cause skew.

    Null texts and texts with no words have fingerprint 0 and are matched normally. Long texts are not
    truncated. Null and duplicate ids are handled as in ``deduplicate_by_id``; empty input returns no rows.
    Other columns are ignored, regardless of their names.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    texts = deduplicate_by_id(
        docs.select(id_col, text_col).toDF("id", "text"), "id", "text"
    )
    schema = f"id {dict(texts.dtypes)['id']}, fingerprint long"
    fingerprints = materialize(
        texts.mapInArrow(
            partial(_fingerprint_batches, shingle_words=shingle_words), schema
        )
    )
    return group_fingerprints(fingerprints, max_distance, tile_size).withColumnRenamed(
        "id", id_col
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep the document with the smallest id in each of the ``near_duplicate_groups``, with all its columns."""
    groups = near_duplicate_groups(docs, id_col=id_col, text_col=text_col, **options)
    duplicate_ids = materialize(
        groups.filter(col(id_col) != col("component_id")).select(id_col)
    )
    return exclude_ids(deduplicate_by_id(docs, id_col, text_col), id_col, duplicate_ids)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Add ``component_id`` to rows with a unique ``id`` and a ``fingerprint``."""
    aggregates = F.min("id").alias("first_id"), F.count("*").alias("copies")
    with scratch_table(
        fingerprints.groupBy("fingerprint").agg(*aggregates)
    ) as fingerprint_stats:
        edges = _build_similarity_edges(
            fingerprint_stats.select("fingerprint"), max_distance, tile_size
        )
        components = connected_components(edges).toDF("fingerprint", "component")
        duplicates = fingerprint_stats.join(components, "fingerprint", "left").filter(
            "component IS NOT NULL OR copies > 1"
        )
        duplicates = materialize(
            duplicates.withColumn("component", coalesce("component", "fingerprint"))
        )
    aggregates = F.min("first_id").alias("component_id"), F.count("*").alias("classes")
    component_stats = materialize(duplicates.groupBy("component").agg(*aggregates))
    component_lookup = materialize(
        salted_join(
            duplicates,
            component_stats,
            ["component"],
            "inner",
            size="classes",
            spread_by=["fingerprint"],
        )
    )
    joined = salted_join(
        fingerprints,
        component_lookup,
        ["fingerprint"],
        "left",
        size="copies",
        spread_by=["id"],
    )
    return joined.select(
        "id", "fingerprint", coalesce("component_id", "id").alias("component_id")
    )


def simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words (all words for shorter texts), ASCII-lowercased and space-joined.
    """
    words, word_counts = split_words(pc.ascii_lower(texts))
    joined_words = (
        pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0]
        .as_buffer()
        .to_pybytes()
    )
    word_starts = lengths_to_offsets(byte_lengths(words) + 1)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    text_ids = lengths_to_segment_ids(shingle_counts)
    shingle_starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    byte_slices = map(
        slice,
        word_starts[shingle_starts].tolist(),
        (word_starts[shingle_starts + widths[text_ids]] - 1).tolist(),
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(joined_words.__getitem__, byte_slices),
            itertools.repeat(_SEED),
        ),
        "<u8",
    )

    # Counting byte values takes one eighth as many passes as counting individual bits.
    bit_counts = [
        np.bincount(text_ids * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], *, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in batch_slices(byte_lengths(batch["text"]), _BATCH_BYTES):
            yield pa.record_batch(
                {
                    "id": batch["id"][rows],
                    "fingerprint": simhash(batch["text"][rows], shingle_words),
                }
            )


def _build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Build a sparse edge list over distinct fingerprints with the same connected components as all matching pairs."""
    spark = fingerprints.sparkSession
    count = fingerprints.count()
    # Each fingerprint expands to many rows, so use partitions much smaller than a file split.
    repartitioned = fingerprints.repartition(
        choose_partition_count(spark, count, _KEYED_AT_ONCE), "fingerprint"
    )
    keyed = repartitioned.mapInArrow(_fuzzy_key_batches, "key long, fingerprint long")
    hot_keys = (
        keyed.groupBy("key")
        .agg(ceil(F.count("*") / tile_size).alias("tiles"))
        .filter("tiles > 1")
    )
    with_tile_counts = join_lookup(
        keyed, materialize(hot_keys), ["key"], "left", spread_by=["fingerprint"]
    ).fillna({"tiles": 1})

    # Each pair of a key's tiles is compared in one cell; an unskewed key has one tile and therefore one cell.
    tile = pmod(xxhash64("fingerprint"), col("tiles"))
    tile_pairs = with_tile_counts.withColumn(
        "other", explode(sequence(lit(0), col("tiles") - 1))
    )
    cell = xxhash64("key", least(tile, "other"), greatest(tile, "other"))
    num_groups = choose_partition_count(spark, count, _COMPARED_AT_ONCE)
    grouped_cells = tile_pairs.select(cell.alias("cell"), "fingerprint").groupBy(
        pmod("cell", lit(num_groups))
    )
    return apply_per_group(
        grouped_cells,
        _verify_candidate_edges,
        "member long, root long",
        max_distance=max_distance,
    ).distinct()


def _fuzzy_key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(fuzzy_keys(batch["fingerprint"].to_numpy())), ["key", "fingerprint"]
        )


def _verify_candidate_edges(rows: pa.Table, *, max_distance: int) -> pa.Table:
    """Compare fingerprints within each cell and return an edge from each non-root fingerprint to its union-find root."""
    order = argsort_rows(rows["cell"].to_numpy())
    cells = rows["cell"].to_numpy()[order]
    fingerprints = rows["fingerprint"].to_numpy()[order]
    first_indices, nodes = group_rows(fingerprints)
    roots = np.arange(len(first_indices))
    left = np.arange(len(cells))
    for offset in range(1, len(cells)):
        left = left[left + offset < len(cells)]
        left = left[cells[left + offset] == cells[left]]
        if not len(left):
            break
        matches = left[
            np.bitwise_count(
                (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        roots = _union_roots(roots, nodes[matches], nodes[matches + offset])
    members = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {
            "member": fingerprints[first_indices[members]],
            "root": fingerprints[first_indices[roots[members]]],
        }
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair of ``left`` and ``right`` nodes and return every node's root."""
    while (unmerged := roots[left] != roots[right]).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
