"""Tests for the helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id, when

from skytill.llm.arrays import group_rows, fast_mod, argsort_rows
from skytill.llm.frames import deduplicate_by_id, salted_join, apply_per_group
from skytill.llm.parcels import (
    MESSAGE_SCHEMA,
    Route,
    pack_columns,
    unpack_messages,
    get_receiver,
    unpack,
)
from skytill.llm.texts import hash_words, batch_slices, split_words
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, words_of

LONGS = st.one_of(st.integers(-(2**63), 2**63 - 1), st.integers(0, 3))
FAST_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@FAST_SETTINGS
@given(st.lists(st.tuples(LONGS, LONGS)))
def test_rows_sort_and_group_as_unsigned_tuples(rows):
    columns = np.array(rows, np.int64).reshape(-1, 2).T
    unsigned = [(a % 2**64, b % 2**64) for a, b in rows]
    assert argsort_rows(*columns).tolist() == sorted(
        range(len(rows)), key=unsigned.__getitem__
    )
    first_indices, group_ids = group_rows(*columns)
    assert first_indices[group_ids].tolist() == [rows.index(row) for row in rows]


@FAST_SETTINGS
@given(st.lists(st.lists(LONGS)))
def test_pack_columns_round_trips(columns):
    packed = pa.scalar(
        pack_columns(*(np.array(column, np.int64) for column in columns))
    )
    assert [column.tolist() for column in unpack(packed)] == columns


@FAST_SETTINGS
@given(st.lists(LONGS))
def test_pack_columns_round_trips_in_signed_and_unsigned_sort_order(values):
    columns = [sorted(values), sorted(values, key=lambda value: value % 2**64)]
    packed = pa.scalar(
        pack_columns(*(np.array(column, np.int64) for column in columns))
    )
    assert [column.tolist() for column in unpack(packed)] == columns


def test_word_hashes_are_distinct_and_position_independent():
    words = [
        "a" * length + suffix
        for length in range(70)
        for suffix in ("a", "b", "\0", "\0\0", "é", "ba")
    ]
    words += map(str, range(100_000))
    hashes = hash_words(pa.array(words))
    assert len(set(hashes)) == len(words)
    assert hash_words(pa.array(words[::-1])[3:]).tolist() == hashes[::-1][3:].tolist()
    assert len(hash_words(pa.array([], pa.string()))) == 0


@FAST_SETTINGS
@given(st.lists(LONGS), st.integers(1, 2**40))
def test_fast_mod_matches_python_modulo(values, divisor):
    assert fast_mod(np.array(values, np.int64), divisor).tolist() == [
        value % divisor for value in values
    ]


def test_sorted_hashes_compress_close_to_entropy_bound():
    hashes = np.sort(np.random.default_rng(0).integers(1 << 26, size=1 << 12))
    assert 8 * len(pack_columns(hashes)) / len(hashes) < 26 - 12 + 2.5


@FAST_SETTINGS
@given(st.lists(st.integers(0, 50)), st.integers(1, 60))
def test_batch_slices_cover_all_rows_with_bounded_size(sizes, limit):
    batches = [
        sizes[batch_slice]
        for batch_slice in batch_slices(np.array(sizes, np.int64), limit)
    ]
    assert sum(batches, []) == sizes and all(
        sum(batch[:-1]) <= limit for batch in batches
    )


def test_split_words_splits_only_on_ascii_whitespace():
    words, counts = split_words(pa.array(EDGE_CASE_TEXTS))
    assert counts.tolist() == [len(words_of(text)) for text in EDGE_CASE_TEXTS]
    assert words.to_pylist() == [
        word for text in EDGE_CASE_TEXTS for word in words_of(text)
    ]


def test_relayed_messages_arrive_complete_and_in_order(spark):
    route = Route(senders=10, receivers=20, fan_out=3)
    receivers = np.random.default_rng(0).integers(0, 20, 100) * 1000
    sent = [route.post(sender, receivers, np.arange(100)) for sender in range(10)]
    assert max(messages.num_rows for messages in sent) <= 3

    def read_messages(messages):
        senders, positions = unpack_messages(messages, 1)
        return pa.table(
            {
                "receiver": [get_receiver(messages)],
                "senders": [senders],
                "places": [positions],
            }
        )

    by_receiver = route.deliver(
        spark.createDataFrame(pa.concat_tables(sent), MESSAGE_SCHEMA)
    ).groupBy("receiver")
    received = apply_per_group(
        by_receiver,
        read_messages,
        "receiver long, senders array<long>, places array<long>",
    ).collect()
    assert {row.receiver: list(zip(row.senders, row.places)) for row in received} == {
        receiver: [
            (sender, position)
            for sender in range(10)
            for position in np.flatnonzero(receivers == receiver)
        ]
        for receiver in receivers
    }


def test_deduplicate_by_id_keeps_one_row_per_id_and_drops_null_ids(spark):
    docs = documents(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    deduped_df = deduplicate_by_id(docs, "doc_id", "text")
    assert deduped_df.columns == docs.columns
    assert sorted(deduped_df.select("doc_id", "text").collect()) == [
        (1, "b"),
        (2, None),
    ]


def test_salted_join_spreads_hot_key_across_partitions(spark, cluster_sized):
    skewed_df = spark.range(60_000).withColumn(
        "key", when(col("id") % 2 == 0, -1).otherwise(col("id"))
    )
    joined_df = salted_join(
        skewed_df,
        skewed_df.groupBy("key").count(),
        ["key"],
        "inner",
        size="count",
        spread_by=["id"],
    )
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 60_000 / 5
