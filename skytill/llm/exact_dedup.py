"""Exact deduplication using polynomial fingerprints (Karp and Rabin, 1987), verified byte for byte.

The fingerprint of bytes b is the sum of b[i] * BASE^i modulo a prime. A chunk that starts at
offset n contributes its own fingerprint times BASE^n, so chunks can be hashed independently.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    decode,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    substring,
    transform,
    xxhash64,
)

from skytill.llm.frames import (
    MAX_SALT_BUCKETS,
    ROWS_PER_SALT,
    deduplicate_by_id,
    salted_join,
    exclude_ids,
)
from skytill.llm.texts import lower_ascii
from skytill.session import materialize, scratch_table

MERSENNE_61 = 2**61 - 1

_HASH_BASE = 0x12F3_5A7C_9E1B_4D69
# Powers are split into two halves of this many bits so that a chunk's dot product fits in a long.
_HALF_BITS = 31
_MAX_CHUNK_BYTES = 1 << 24


@dataclass(frozen=True)
class Fingerprinter:
    """Fingerprint and compare texts in chunks.

    ``ignore_case`` applies to ASCII letters only. ``chunk_bytes`` and ``modulus`` do not affect which texts match.
    """

    ignore_case: bool = False
    chunk_bytes: int = 1 << 16
    modulus: int = MERSENNE_61

    def __post_init__(self):
        if not (
            0 < self.chunk_bytes <= _MAX_CHUNK_BYTES and 1 < self.modulus <= MERSENNE_61
        ):
            raise ValueError(
                "A chunk holds 1 to 2^24 bytes, and the modulus is from 2 to 2^61 - 1"
            )

    def chunks(self, texts: DataFrame) -> DataFrame:
        """Explode ``bytes`` into ``index`` and ``chunk`` rows. An empty value yields one empty chunk."""

        def split_into_chunks(data: Column) -> Column:
            starts = sequence(
                lit(1), greatest(length(data), lit(1)), lit(self.chunk_bytes)
            )
            return transform(
                starts, lambda start: substring(data, start, self.chunk_bytes)
            )

        # Bind the text to a lambda variable so it is read once; a column reference would copy it for every chunk.
        chunk_array = transform(array("bytes"), split_into_chunks)[0]
        return texts.select("*", posexplode(chunk_array).alias("index", "chunk")).drop(
            "bytes"
        )

    def fingerprints(self, texts: DataFrame) -> DataFrame:
        """Return ``id``, ``length`` and ``fingerprint`` for each row of ``id`` and ``bytes``.

        Single-chunk texts are hashed without a shuffle. Chunks of longer texts are repartitioned across all tasks.
        """
        schema = f"id {dict(texts.dtypes)['id']}, length long, fingerprint long"
        is_long = length("bytes") > self.chunk_bytes
        short_texts = texts.filter(~is_long).select(
            "id", lit(0).alias("index"), col("bytes").alias("chunk")
        )
        terms = (
            self.chunks(texts.filter(is_long))
            .repartition("id", "index")
            .mapInArrow(self._terms, schema)
        )
        fingerprint = (
            F.sum(col("fingerprint").cast("decimal(20)")) % self.modulus
        ).cast("long")
        return short_texts.mapInArrow(self._terms, schema).union(
            terms.groupBy("id").agg(F.sum("length"), fingerprint)
        )

    def differ(self, left: Column, right: Column) -> Column:
        """Return whether two chunks differ. Case is folded per byte, as a chunk may split a multi-byte character."""
        if not self.ignore_case:
            return left != right
        left_lower, right_lower = (
            lower_ascii(decode(chunk, "ISO-8859-1")) for chunk in (left, right)
        )
        return (left != right) & (left_lower != right_lower)

    def _terms(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each chunk's fingerprint, shifted by its byte offset in the text."""
        bases = itertools.repeat(_HASH_BASE, self.chunk_bytes - 1)
        powers = np.array(
            list(
                itertools.accumulate(
                    bases, lambda power, base: power * base % self.modulus, initial=1
                )
            )
        )
        power_halves = np.stack(np.divmod(powers, 1 << _HALF_BITS))
        for batch in batches:
            lengths, terms = [], []
            for index, scalar in zip(batch["index"].to_pylist(), batch["chunk"]):
                chunk = scalar.as_py().lower() if self.ignore_case else scalar.as_py()
                high, low = (
                    power_halves[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8)
                ).tolist()
                shift = pow(_HASH_BASE, index * self.chunk_bytes, self.modulus)
                lengths.append(len(chunk))
                terms.append(((high << _HALF_BITS) + low) * shift % self.modulus)
            columns = [
                batch["id"],
                pa.array(lengths, pa.int64()),
                pa.array(terms, pa.int64()),
            ]
            yield pa.record_batch(columns, ["id", "length", "fingerprint"])


def exact_duplicate_groups(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Return each document's id, ``keep_id`` (the largest id with the same text), ``group_size`` and ``kept``.

    ``options`` are passed to ``Fingerprinter``. Hash collisions cannot affect the result: each
    text is compared with the text of its ``keep_id``, and mismatches are regrouped.

    Null text is treated as empty, and texts are never truncated. Null or duplicate ids are handled
    as in ``deduplicate_by_id``. Empty input returns no rows. Other columns are ignored regardless of name.
    """
    fingerprinter = Fingerprinter(**options)
    texts = deduplicate_by_id(
        docs.select(id_col, text_col).toDF("id", "text"), "id", "text"
    )
    texts = texts.select("id", coalesce("text", lit("")).cast("binary").alias("bytes"))
    fingerprints = materialize(
        fingerprinter.fingerprints(texts).withColumn("attempt", lit(0))
    )
    keys = ["fingerprint", "length", "attempt"]
    while True:
        groups = fingerprints.groupBy(*keys).agg(
            F.max("id").alias("keep_id"), count("*").alias("group_size")
        )
        groups = materialize(groups.filter("group_size > 1"))
        assignments = materialize(
            salted_join(
                fingerprints, groups, keys, "left", size="group_size", spread_by=["id"]
            )
        )
        collisions = _find_hash_collisions(
            texts, assignments.filter("group_size > 1"), fingerprinter
        )
        if collisions.isEmpty():
            break
        flagged = fingerprints.join(
            collisions.withColumn("step", lit(1)), "id", "left"
        ).fillna({"step": 0})
        fingerprints = materialize(
            flagged.withColumn("attempt", col("attempt") + col("step")).drop("step")
        )

    keep_id = coalesce("keep_id", "id")
    result = assignments.select(
        "id", keep_id, coalesce("group_size", lit(1)), col("id") == keep_id
    )
    return result.toDF(id_col, "keep_id", "group_size", "kept")


def drop_exact_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Return the document kept from each group in ``exact_duplicate_groups``, with all its columns."""
    groups = exact_duplicate_groups(docs, id_col=id_col, text_col=text_col, **options)
    return exclude_ids(
        deduplicate_by_id(docs, id_col, text_col),
        id_col,
        materialize(groups.filter("NOT kept").select(id_col)),
    )


def _find_hash_collisions(
    texts: DataFrame, members: DataFrame, fingerprinter: Fingerprinter
) -> DataFrame:
    """Return the ids whose text differs from the text of their ``keep_id``.

    A sort-merge join streams the members' chunks against the single canonical chunk they should match.
    Large groups are salted, with the canonical text replicated to each salt bucket.
    """
    num_salts = least(ceil(col("group_size") / ROWS_PER_SALT), lit(MAX_SALT_BUCKETS))
    salt = pmod(xxhash64("id"), "pieces")
    all_salts = explode(sequence(lit(0), col("pieces") - 1)).alias("piece")
    with scratch_table(
        texts.join(members.select("id", "keep_id", num_salts.alias("pieces")), "id")
    ) as member_texts:
        candidate_chunks = fingerprinter.chunks(
            member_texts.filter("id != keep_id")
        ).withColumn("piece", salt)
        canonical_chunks = fingerprinter.chunks(member_texts.filter("id = keep_id"))
        canonical_chunks = canonical_chunks.select(
            "keep_id", "index", col("chunk").alias("kept"), all_salts
        )
        pairs = candidate_chunks.join(
            canonical_chunks.hint("merge"), ["keep_id", "index", "piece"]
        )
        return materialize(
            pairs.filter(fingerprinter.differ(col("chunk"), col("kept")))
            .select("id")
            .distinct()
        )
